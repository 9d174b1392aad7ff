"""Column profiling: value counts and summary statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull


def count_values(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the ``row_count`` for each distinct combination of column values, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def count_distinct_by(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null values of ``value_col`` in each group.

    Spark first shuffles by both group and value, which spreads a skewed group across all tasks.
    """
    return df.groupBy(group_col).agg(count_distinct(value_col).alias(output_col))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its total, non-null and exact distinct counts, min, max and mean.

    Each column is scanned separately and reduced to value counts. This amounts to one pass over columnar files
    and avoids expanding every row once per distinct aggregate.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, column) for column in columns)
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value = col(column).cast("double")
    row_count = col("row_count")
    non_null_count = F.sum(when(value.isNotNull(), row_count))
    return count_values(df, column).agg(
        lit(column).alias("column_name"),
        zeroifnull(F.sum(row_count)).alias("total_rows"),
        zeroifnull(non_null_count).alias("non_null_count"),
        count(column).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * row_count) / non_null_count).alias("mean_value"),
    )
