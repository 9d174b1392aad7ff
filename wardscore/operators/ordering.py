"""Row numbering, running totals and top-k selection without moving all rows to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wardscore.operators.joins import lookup
from wardscore.sources.scratch import materialize


def add_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign distinct rows the keys ``after + 1``, ``after + 2``, ... in ascending order with nulls first.

    Rows are range-partitioned, sorted and numbered within each partition. One summary row per partition is collected
    to compute its offset, so the keys are independent of both the input partitioning and the range boundaries.
    """
    partitioned = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumn("_position", monotonically_increasing_id())
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(count("*"), F.max("_position")).collect()
    )

    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    last_key = after
    for partition_id, row_count, last_position in partition_stats:
        last_key += row_count
        offsets[partition_id] = last_key - last_position
    return numbered.select(
        (col("_position") + lit(offsets)[col("_range")]).alias(key_col), *df.columns
    )


def add_running_total(
    df: DataFrame, amount: Column, order_by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount`` in each group, and the ``group_total``.

    Rows must be unique on ``within`` and ``order_by``; the order is ascending with nulls first. A plain window
    would process each group in a single task. Instead, each range partition is summed independently, and only the
    partition totals are combined.
    """
    partitioned = materialize(_range_partition(df, [*within, *order_by]))
    partition_cols = [*within, "_range"]

    cumulative_window = Window.partitionBy(*within).orderBy("_range")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = partitioned.groupBy(*partition_cols).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *partition_cols,
        (F.sum("_total").over(cumulative_window) - col("_total")).alias("_offset"),
        F.sum("_total").over(group_window).alias("group_total"),
    )
    partial_sums = partitioned.withColumn(
        "running_total",
        F.sum(amount).over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
    )
    with_offsets = lookup(partial_sums, offsets, partition_cols, null_safe=within)
    return with_offsets.withColumn(
        "running_total", col("running_total") + col("_offset")
    ).drop("_range", "_offset")


def get_top_rows(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``row_no``. Each task takes its local top ``k`` before the merge."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("row_no"), *df.columns
    )


def first_per_key(df: DataFrame, key: Sequence[str], *order_by: Column) -> DataFrame:
    """Deduplicate to the first row per key. Spark applies the limit before the shuffle, so hot keys stay cheap."""
    row_no = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_no).filter(col("_place") == 1).drop("_place")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition by range. Boundaries are sampled and vary between runs, so materialize the result before reuse."""
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
