"""Dimension cardinality estimates, computed in one pass that shuffles only HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

# Column combinations to count distinct values of. Combinations containing a null are excluded.
_DISTINCT_COUNT_KEYS = {
    "providers": ("provider_id",),
    "locations": ("location",),
    "results": ("provider_id", "source_measure_id", "measure_end_date"),
}

# HyperLogLog sketches of 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_distinct_members(raw: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct provider, location and result counts, per state and overall."""
    sketches = []
    for name, columns in _DISTINCT_COUNT_KEYS.items():
        key_hash = when(concat(*columns).isNotNull(), xxhash64(*columns))
        sketches.append(hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name))
    by_state = raw.groupBy("state").agg(count("*").alias("row_count"), *sketches)
    merged_sketches = (hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_KEYS)
    overall = by_state.agg(
        lit("all").alias("grain"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *merged_sketches
    )
    combined = by_state.withColumn("grain", lit("state")).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.select(
        "grain",
        "state",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_KEYS)
    )
