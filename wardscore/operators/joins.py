"""Skew-tolerant many-to-one joins.

None of these joins forces a broadcast. Spark broadcasts a lookup table if it is smaller than
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides, and adaptive query execution (AQE) splits
skewed partitions across tasks. The lookup side is first reduced to one row per join key to prevent fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``df``. Join keys in ``null_safe`` use null-safe equality."""
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = [
        (
            col(name).eqNullSafe(col(alias))
            if name in null_safe
            else col(name) == col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. The hint can be applied to either side.

    Spark estimates size from compressed files and ignores ``explode``, so it can badly underestimate a large input.
    """
    return df.hint("merge")


def hint_shuffle_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup table that grows with the input but is far smaller than the probe side.

    Both sides are shuffled. Each task holds one partition of the lookup table and streams the probe side unsorted.
    """
    return lookup_df.hint("shuffle_hash")


def aggregate_by_key(
    df: DataFrame, on: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the lookup side of a join on that key.

    AQE splits a skewed join only if both sides come directly from a shuffle. Grouping by the key alone would
    let the join reuse the aggregate's partitioning, sending all rows of a hot key to a single task. Adding a
    hash of the key to the grouping prevents that reuse without changing the groups.
    """
    group_cols = [*on, F.hash(on[0]).alias("_hash")]
    aggregated = (
        df.groupBy(*group_cols).agg(*aggregates)
        if aggregates
        else df.select(*group_cols).distinct()
    )
    return aggregated.drop("_hash")


def lookup_first(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    value_col: str,
    order_by: str | None = None,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Add the first non-null ``value_col`` among matching lookup rows (by default the smallest), or null if none."""
    first_value = (
        F.min(value_col)
        if order_by is None
        else F.min(when(isnotnull(value_col), struct(order_by, value_col)))[value_col]
    )
    return lookup(
        df,
        aggregate_by_key(lookup_df, on, first_value.alias(value_col)),
        on,
        "left",
        null_safe,
    )


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return lookup(df, aggregate_by_key(other, on), on, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return lookup(df, aggregate_by_key(other, on), on, "left_anti", null_safe)


def flag_match(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in ``other``."""
    joined = lookup(
        df, aggregate_by_key(other, on).withColumn(flag_col, lit(True)), on, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def keep_if_nonempty(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return all rows of ``df`` if ``other`` is non-empty, and no rows otherwise."""
    return df.filter(other.exists())


def find_unmatched_keys(
    df: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct join keys in ``df`` that are missing from ``other``. Null keys never match."""
    return anti_join(df.select(*on).distinct(), other, on)


def count_matched_rows(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a single row with the total row count and the count of rows whose join key exists in ``other``."""
    key_counts = flag_match(df.groupBy(*on).count(), other, on, "found")
    return key_counts.agg(
        zeroifnull(F.sum("count")).alias("total_rows"),
        zeroifnull(F.sum(when(col("found"), col("count")))).alias("matched_rows"),
    )
