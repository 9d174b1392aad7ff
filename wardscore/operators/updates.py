"""UPDATE and MERGE semantics, implemented as joins that return the updated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col

from wardscore.operators.joins import lookup, lookup_first, aggregate_by_key, anti_join


def backfill_nulls(
    target: DataFrame, source: DataFrame, on: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in a column with the minimum matching source value. Non-null values are unchanged."""
    joined = _lookup_min_value(target, source, on, column)
    return joined.withColumn(column, coalesce(column, "_offered")).drop("_offered")


def backfill_matched(
    target: DataFrame, source: DataFrame, on: Sequence[str], column: str
) -> DataFrame:
    """Overwrite a column with the minimum matching source value. Rows without one are unchanged."""
    joined = _lookup_min_value(target, source, on, column)
    return joined.withColumn(column, coalesce("_offered", column)).drop("_offered")


def enrich_dim_first(
    dimension: DataFrame, fact: DataFrame, key: str, column: str
) -> DataFrame:
    """Set a dimension column to the minimum fact value for each key, or to null if there is none."""
    joined = _lookup_min_value(dimension, fact, [key], column)
    return joined.withColumn(column, col("_offered")).drop("_offered")


def enrich_dim_avg(
    dimension: DataFrame, fact: DataFrame, key: str, column: str
) -> DataFrame:
    """Set a dimension column to the mean fact value for each key. Rows with no non-null fact values are unchanged."""
    means = aggregate_by_key(
        fact.filter(col(column).isNotNull()), [key], avg(column).alias("_offered")
    )
    return (
        lookup(dimension, means, [key], "left")
        .withColumn(column, coalesce("_offered", column))
        .drop("_offered")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Replace all target rows whose key appears in ``changes``, and insert the rows with new keys."""
    return anti_join(target, changes, key, null_safe).unionByName(changes)


def _lookup_min_value(
    target: DataFrame, source: DataFrame, on: Sequence[str], column: str
) -> DataFrame:
    return lookup_first(
        target, source.select(*on, col(column).alias("_offered")), on, "_offered"
    )
