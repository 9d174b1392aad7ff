"""Key uniqueness and referential integrity checks for the star schema, since Parquet enforces neither."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardscore.operators.joins import lookup
from wardscore.operators.profiles import count_values
from wardscore.warehouse.star import DIMENSIONS, FOREIGN_KEYS, TABLES, Star


def check_key_integrity(star: Star) -> DataFrame:
    """Return the ``bad_rows`` count for each table, key column and violation type, including zero counts."""
    duplicates = [_count_duplicates(star, role) for role in DIMENSIONS]
    fk_violations = [
        _count_foreign_key_violations(star, role, target)
        for role, targets in FOREIGN_KEYS.items()
        for target in targets
    ]
    return reduce(DataFrame.unionByName, duplicates + fk_violations)


def _count_duplicates(star: Star, role: str) -> DataFrame:
    dimension = DIMENSIONS[role]
    return _aggregate_violations(
        star.table(role),
        role,
        dimension.key,
        duplicate_id=F.count("*") - count_distinct(dimension.key),
        duplicate_member=F.count("*") - count_distinct(struct(*dimension.natural_key)),
    )


def _count_foreign_key_violations(star: Star, role: str, dimension: str) -> DataFrame:
    key = DIMENSIONS[dimension].key
    dimension_keys = star.table(dimension).select(key, lit(True).alias("is_member"))
    key_counts = lookup(
        count_values(star.table(role), key), dimension_keys, [key], "left"
    )
    return _aggregate_violations(
        key_counts,
        role,
        key,
        null_id=F.sum(when(isnull(key), col("row_count"))),
        orphan=F.sum(when(isnotnull(key) & isnull("is_member"), col("row_count"))),
    )


def _aggregate_violations(
    df: DataFrame, role: str, column: str, **violations: Column
) -> DataFrame:
    counts = df.agg(
        lit(TABLES[role].name).alias("table_name"),
        lit(column).alias("column_name"),
        *(zeroifnull(count).alias(name) for name, count in violations.items()),
    )
    return counts.unpivot(
        ["table_name", "column_name"], list(violations), "problem", "bad_rows"
    )
