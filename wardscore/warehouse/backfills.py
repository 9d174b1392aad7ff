"""Filling the fact's ``survey_response_rate_float`` from the raw table.

Where several raw rates match, the smallest is taken, so the outcome never depends on row order. Every function
returns the whole fact, with no row added or lost and the column's earlier value in ``old_rate``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wardscore.functions.parsing import pad_zip, to_number
from wardscore.operators.columns import alter_columns
from wardscore.operators.joins import (
    hint_shuffle_hash_join,
    lookup,
    lookup_first,
    aggregate_by_key,
    hint_shuffle_join,
)
from wardscore.operators.partitions import repartition_by_key
from wardscore.operators.updates import backfill_matched, backfill_nulls
from wardscore.schemas import BACKFILLED_RATE, DOUBLE, LONG, RATE
from wardscore.sources.scratch import materialize
from wardscore.warehouse.star import Star, star_join

ProviderKey = Callable[[Column], Column]


def same_text(provider_id: Column) -> Column:
    """Return a join key that matches provider ids as exact strings."""
    return provider_id


def same_number(provider_id: Column) -> Column:
    """Return an integer join key that ignores leading zeros. Non-numeric provider ids never match."""
    return to_number(provider_id, LONG)


def same_number_or_text(provider_id: Column) -> Column:
    """Return a join key that matches provider ids as integers, falling back to exact strings."""
    return coalesce(same_number(provider_id).cast("string"), provider_id)


def hospital_rates(star: Star, raw: DataFrame, provider_key: ProviderKey) -> DataFrame:
    """Return the minimum rate across all periods, or null, for each hospital whose provider is in the raw table.

    The result is materialized so that Spark knows its size and shuffles the fact table only when necessary.
    """
    provider = provider_key(col("provider_id")).alias("provider")
    # A submission repeats its rate on every row, so deduplicate before parsing.
    raw_rates = raw.select("provider_id", RATE).distinct().select(provider, RATE)
    min_rates = aggregate_by_key(
        raw_rates, ["provider"], F.min(to_number(col(RATE))).alias(BACKFILLED_RATE)
    )
    return materialize(
        lookup(
            star.hospital.select("hospital_id", provider), min_rates, ["provider"]
        ).drop("provider")
    )


def fill_missing_rates(
    star: Star, raw: DataFrame, provider_key: ProviderKey = same_number
) -> DataFrame:
    """Fill null rates in the fact table with the provider's rate."""
    rates = hospital_rates(star, raw, provider_key)
    return backfill_nulls(_with_old_rate(star), rates, ["hospital_id"], BACKFILLED_RATE)


def overwrite_rates(
    star: Star, raw: DataFrame, provider_key: ProviderKey = same_text
) -> DataFrame:
    """Overwrite each fact row's rate with its provider's rate, keeping the existing value if the provider has none."""
    rates = hospital_rates(star, raw, provider_key)
    return backfill_matched(
        _with_old_rate(star), rates, ["hospital_id"], BACKFILLED_RATE
    )


def refill_rates(
    star: Star, raw: DataFrame, provider_key: ProviderKey = same_number_or_text
) -> DataFrame:
    """Drop and recreate the rate column, then backfill it by provider, so that no stale values remain."""
    cleared_df = alter_columns(
        _with_old_rate(star), drop=[BACKFILLED_RATE], add={BACKFILLED_RATE: DOUBLE}
    )
    return backfill_nulls(
        cleared_df,
        hospital_rates(star, raw, provider_key),
        ["hospital_id"],
        BACKFILLED_RATE,
    )


def fill_rates_via_dimensions(star: Star, raw: DataFrame) -> DataFrame:
    """Fill missing rates from raw rows with the same ZIP code, hospital name, measure code and question.

    Raw rates are first mapped to surrogate keys, so the full fact table is never joined to the two large dimensions and
    only rows with a null rate are shuffled, once. There is nearly one rate per raw row, so partitions scale with row count.
    """
    fact = _with_old_rate(star)
    rate = col(BACKFILLED_RATE)
    typed_df = raw.withColumns(
        {BACKFILLED_RATE: to_number(col(RATE)), "zip_code": pad_zip(col("zip_code"))}
    )
    with_rate_df = typed_df.filter(rate.isNotNull())
    if with_rate_df.isEmpty():
        return fact

    # On both sides, replace the long question text with its lowest survey id to reduce shuffle size.
    question_ids = star.survey.withColumnRenamed("survey_id", "wording")
    encoded_df, surveys = (
        lookup_first(df, question_ids, ["survey_question"], "wording")
        for df in (with_rate_df, star.survey)
    )
    lookup_dims = Star.of(measure=star.measure, survey=materialize(surveys))

    id_cols = ["country_id", "hospital_id"]
    site_cols = ["zip_code", "hospital_name"]
    result_cols = ["source_measure_id", "wording"]
    missing_df = fact.filter(rate.isNull())
    sites = star_join(
        star,
        missing_df.select(*id_cols).distinct(),
        geography=["zip_code"],
        hospital=["hospital_name"],
    )
    rates = repartition_by_key(
        encoded_df.select(*site_cols, *result_cols, rate),
        [*site_cols, *result_cols],
        raw.count(),
    )
    min_rates = rates.groupBy(*site_cols, *result_cols).agg(
        F.min(rate).alias(BACKFILLED_RATE)
    )
    rate_lookup = materialize(
        min_rates.join(hint_shuffle_hash_join(sites), site_cols).select(
            *id_cols, *result_cols, BACKFILLED_RATE
        )
    )

    enriched_df = star_join(
        lookup_dims,
        missing_df,
        "left",
        measure=["source_measure_id"],
        survey=["wording"],
    )
    join_key = [*id_cols, *result_cols]
    row_count = missing_df.count() + rate_lookup.count()
    target_df, source_df = (
        repartition_by_key(df, join_key, row_count)
        for df in (enriched_df.drop(BACKFILLED_RATE), rate_lookup)
    )
    filled_df = lookup(target_df, hint_shuffle_join(source_df), join_key, "left")
    return fact.filter(rate.isNotNull()).unionByName(filled_df.select(*fact.columns))


def _with_old_rate(star: Star) -> DataFrame:
    return star.fact.withColumn("old_rate", col(BACKFILLED_RATE))
