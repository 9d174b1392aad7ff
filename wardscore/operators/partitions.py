"""Repartition DataFrames based on row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_key(df: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Hash-partition an input of up to ``max_rows`` rows by key, targeting at most ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, and a few megabytes can hold millions of survey rows. Partial aggregation
    on a nearly unique key keeps them all in memory without reducing them. Repartitioning first limits that per task.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, max_rows // ROWS_PER_TASK + 1
    )
    return df.repartition(n_partitions, *key)
