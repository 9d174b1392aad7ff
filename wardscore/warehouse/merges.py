"""Merge a new load into a stored star schema while preserving existing surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wardscore import schemas
from wardscore.functions.parsing import pad_zip, raw_date, raw_number
from wardscore.operators.joins import (
    semi_join,
    flag_match,
    lookup_first,
    find_unmatched_keys,
    anti_join,
)
from wardscore.operators.ordering import add_surrogate_key
from wardscore.sources.scratch import materialize
from wardscore.warehouse.cleaning import standardize_keys
from wardscore.warehouse.dimensions import HOSPITAL_KEY, GEOGRAPHY_KEY, SURVEY_KEY
from wardscore.warehouse.star import Star

# The columns of a hospital's natural key that are stored directly in the hospital dimension.
HOSPITAL_IDENTITY = ("provider_id", "hospital_name", "city", "location")

_FACT_GRAIN = ("hospital_id", "measure_id")


def find_unknown_hospitals(star: Star, raw: DataFrame) -> DataFrame:
    """Return the distinct raw hospitals, with their geography columns, that have no exact match in the dimension."""
    hospitals = standardize_keys(raw).select(*HOSPITAL_KEY).distinct()
    return anti_join(
        hospitals, star.hospital, HOSPITAL_IDENTITY, null_safe=HOSPITAL_IDENTITY
    )


def build_new_hospital_rows(star: Star, raw: DataFrame, max_id: int) -> DataFrame:
    """Build dimension rows for unknown hospitals, with ids starting after ``max_id`` and a geography id if one exists."""
    with_geography = lookup_first(
        find_unknown_hospitals(star, raw),
        star.geography,
        GEOGRAPHY_KEY,
        "country_id",
        null_safe=GEOGRAPHY_KEY,
    )
    members = with_geography.groupBy(*HOSPITAL_IDENTITY).agg(
        F.min("country_id").alias("country_id")
    )
    return add_surrogate_key(members, "hospital_id", HOSPITAL_IDENTITY, max_id).select(
        *schemas.HOSPITAL.names
    )


def find_unmatched_rows(star: Star, raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``merge_results`` rejects, unchanged, with a ``reason`` column."""
    # There are usually few enough unknown providers to broadcast, which avoids shuffling the wide raw rows.
    unknown_providers = materialize(
        find_unmatched_keys(raw, star.hospital, ["provider_id"])
    )
    flagged = flag_match(
        _with_measure_id(star, raw), unknown_providers, ["provider_id"], "is_stranger"
    )
    reason = (
        when(col("is_stranger") | isnull("provider_id"), "unknown_hospital")
        .when(isnull("measure_id"), "unknown_measure")
        .alias("reason")
    )
    return flagged.select(*raw.columns, reason).filter(isnotnull("reason"))


def merge_results(star: Star, raw: DataFrame) -> DataFrame:
    """Return the fact table with the raw rows upserted by hospital and measure.

    Each raw row gets the minimum matching id from each dimension. ``origin`` indicates whether a row was ``kept``,
    ``updated`` or ``inserted``.
    """
    parsed_columns = {
        "zip_code": pad_zip(col("zip_code")),
        **{name: raw_number(name) for name in schemas.NUMBER_TYPES},
    }
    df = (
        _with_measure_id(star, raw)
        .filter(isnotnull("measure_id"))
        .withColumns(parsed_columns)
    )
    df = lookup_first(
        df, star.survey, SURVEY_KEY, "survey_id", null_safe=[schemas.STAR_FOOTNOTE]
    )
    df = lookup_first(df, star.hospital, ["provider_id"], "hospital_id").filter(
        isnotnull("hospital_id")
    )
    incoming = materialize(
        lookup_first(df, star.geography, GEOGRAPHY_KEY, "country_id").select(
            *schemas.FACT.names
        )
    )

    # The fact table is only filtered by the incoming keys, so a small load does not shuffle it.
    unchanged_rows = anti_join(star.fact, incoming, _FACT_GRAIN).withColumn(
        "origin", lit("kept")
    )
    matched_keys = materialize(
        semi_join(star.fact.select(*_FACT_GRAIN).distinct(), incoming, _FACT_GRAIN)
    )
    origin = when(col("is_stored"), "updated").otherwise("inserted")
    upserted_rows = (
        flag_match(incoming, matched_keys, _FACT_GRAIN, "is_stored")
        .withColumn("origin", origin)
        .drop("is_stored")
    )
    return unchanged_rows.unionByName(upserted_rows, allowMissingColumns=True)


def _with_measure_id(star: Star, raw: DataFrame) -> DataFrame:
    """Add ``measure_id`` (null if unmatched) to the raw rows, leaving their string columns unchanged."""
    date_aliases = {name: f"_{name}" for name in schemas.PERIOD}
    with_dates = raw.withColumns(
        {alias: raw_date(name) for name, alias in date_aliases.items()}
    )
    measures = star.measure.withColumnsRenamed(date_aliases)
    return lookup_first(
        with_dates,
        measures,
        ["source_measure_id", *date_aliases.values()],
        "measure_id",
    )
