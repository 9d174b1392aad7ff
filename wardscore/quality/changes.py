"""Restatement and drift detection between newly published and stored data."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from wardscore.functions.parsing import raw_date, raw_number, to_date
from wardscore.operators.joins import hint_shuffle_hash_join, lookup, aggregate_by_key
from wardscore.operators.ordering import add_running_total
from wardscore.operators.partitions import repartition_by_key
from wardscore.schemas import ANSWER_PERCENT, LINEAR_MEAN, PERIOD, STARS
from wardscore.sources.scratch import materialize
from wardscore.warehouse.star import Star, star_join

# A row's value is the first non-null of these columns.
_VALUE_COLUMNS = (LINEAR_MEAN, ANSWER_PERCENT, STARS)
_MEASURE_CODE = "source_measure_id"

_SUBMISSION_KEY = ("provider_id", *PERIOD)
_PERIOD_TEXT_COLUMNS = {name: f"{name}_text" for name in PERIOD}

# Columns that identify a submission in the stored and raw data.
_STORED_KEY = ("hospital_id", *PERIOD)
_RAW_KEY = ("provider_id", *_PERIOD_TEXT_COLUMNS.values())


def find_restatements(star: Star, raw: DataFrame) -> DataFrame:
    """Return the results that were ``added``, ``withdrawn`` or ``revised`` in submissions present in both inputs.

    Duplicate results within an input resolve to the maximum value. The result key is nearly unique, so rows are
    filtered to the common submissions before grouping, and the shuffle is sized to the filtered row count.
    """
    result_key = [*_SUBMISSION_KEY, _MEASURE_CODE]
    value = col("value")
    stored = star_join(
        star,
        star.fact.withColumn("value", coalesce(*_VALUE_COLUMNS)),
        measure=[*PERIOD, _MEASURE_CODE],
    )
    stored = stored.select(*_STORED_KEY, _MEASURE_CODE, value).dropna(
        subset=[*_STORED_KEY, _MEASURE_CODE]
    )
    incoming = raw.withColumnsRenamed(_PERIOD_TEXT_COLUMNS).select(
        *_RAW_KEY, _MEASURE_CODE, _raw_value()
    )
    incoming = incoming.dropna(subset=[*_RAW_KEY, _MEASURE_CODE])
    common_submissions, n_rows = _find_common_submissions(star, stored, incoming)

    def filter_to_common(
        df: DataFrame, join_key: tuple[str, ...], is_raw: bool
    ) -> DataFrame:
        submissions = common_submissions.filter(col("is_raw") == is_raw)
        return lookup(df, hint_shuffle_hash_join(submissions), join_key).select(
            *result_key, value, "is_raw"
        )

    combined = filter_to_common(incoming, _RAW_KEY, is_raw=True).union(
        filter_to_common(stored, _STORED_KEY, is_raw=False)
    )
    results = (
        repartition_by_key(combined, result_key, n_rows)
        .groupBy(*result_key)
        .agg(
            bool_or("is_raw").alias("in_raw"),
            bool_or(~col("is_raw")).alias("in_store"),
            F.max(when(~col("is_raw"), value)).alias("stored_value"),
            F.max(when(col("is_raw"), value)).alias("raw_value"),
        )
    )
    change_kind = (
        when(~col("in_store"), "added")
        .when(~col("in_raw"), "withdrawn")
        .when(~col("stored_value").eqNullSafe(col("raw_value")), "revised")
    )
    changes = results.select(
        *result_key, change_kind.alias("change_kind"), "stored_value", "raw_value"
    )
    return changes.filter(isnotnull("change_kind"))


def compute_drift(raw: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compare each measure's distribution between the raw table's latest period (old) and a delivery (new).

    ``distance`` is the Kolmogorov-Smirnov distance between the two, or null if either has no values.
    """
    end_date = raw_date("measure_end_date")
    latest_end_date = (
        raw.select("measure_end_date").distinct().agg(F.max(end_date)).scalar()
    )
    baseline = raw.filter(end_date == latest_end_date).select(
        _MEASURE_CODE, _raw_value(), lit(False).alias("is_new")
    )
    by_value = baseline.union(
        delivery.select(_MEASURE_CODE, _raw_value(), lit(True))
    ).groupBy(_MEASURE_CODE, "value")
    counts = by_value.agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    counts = materialize(counts).dropna(subset=[_MEASURE_CODE, "value"])

    sizes = [F.sum(side).alias(f"{side}_rows") for side in ("old", "new")]
    means = [
        try_divide(F.sum(col(side) * col("value")), F.sum(side)).alias(f"{side}_mean")
        for side in ("old", "new")
    ]
    pmf_diff = try_divide("old", "old_rows") - try_divide("new", "new_rows")
    cdf_diffs = add_running_total(
        lookup(
            counts, aggregate_by_key(counts, [_MEASURE_CODE], *sizes), [_MEASURE_CODE]
        ),
        pmf_diff,
        ["value"],
        [_MEASURE_CODE],
    )
    distance = F.max(F.abs("running_total"))
    return cdf_diffs.groupBy(_MEASURE_CODE).agg(
        *sizes, *means, when(distance > 1, 1.0).otherwise(distance).alias("distance")
    )


def _find_common_submissions(
    star: Star, stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, int]:
    """Return the submissions in both inputs, one row per stored or raw key, and their total input row count."""
    providers = aggregate_by_key(star.hospital, ["hospital_id", "provider_id"])
    stored_counts = lookup(
        stored.groupBy(*_STORED_KEY).count(), providers, ["hospital_id"]
    ).withColumn("is_raw", lit(False))
    period_dates = {
        name: to_date(col(text_column))
        for name, text_column in _PERIOD_TEXT_COLUMNS.items()
    }
    incoming_counts = (
        incoming.groupBy(*_RAW_KEY)
        .count()
        .withColumns({**period_dates, "is_raw": lit(True)})
    )
    submissions = materialize(
        stored_counts.unionByName(incoming_counts, allowMissingColumns=True)
    )

    match_flags = aggregate_by_key(
        submissions,
        _SUBMISSION_KEY,
        (bool_or("is_raw") & bool_or(~col("is_raw"))).alias("in_both"),
    )
    common = lookup(
        submissions,
        hint_shuffle_hash_join(match_flags.filter("in_both")),
        _SUBMISSION_KEY,
        "left_semi",
    )
    observation = Observation()
    common = materialize(
        common.observe(observation, zeroifnull(F.sum("count")).alias("rows"))
    )
    return common, observation.get["rows"]


def _raw_value() -> Column:
    return coalesce(*map(raw_number, _VALUE_COLUMNS)).alias("value")
