"""Jobs for exploring any table in a data directory. Column lists are passed as comma-separated names."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wardscore.operators import profiles
from wardscore.operators.columns import split_list
from wardscore.schemas import RATE, STARS
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE
from wardscore.warehouse.star import STAR_BUILDS, TABLES, Star, resolve_star_store

_STAR_ROLES = {table.name: role for role, table in TABLES.items()}


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = TABLES["fact"].name,
    columns: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read the current version of a table, with an optional column projection and SQL filter."""
    store = Store(spark, data_dir)
    df = (
        Star.stored_in(store).table(_STAR_ROLES[table])
        if table in _STAR_ROLES
        else store.scan(table)
    )
    df = df.filter(where) if where else df
    return df.selectExpr(*split_list(columns)) if columns else df


def preview(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE, rows: int = 50
) -> DataFrame:
    """Return a table's first rows, sorted by all columns so that the result is deterministic."""
    df = scan_table(spark, data_dir, table)
    return df.orderBy(*df.columns).limit(rows)


def distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = RAW_TABLE,
    columns: str = RATE,
    where: str | None = None,
    limit: int = 0,
) -> DataFrame:
    """List the sorted distinct values of the given columns or SQL expressions, up to ``limit`` rows (0 for all)."""
    values = scan_table(spark, data_dir, table, columns, where).distinct()
    ordered = values.orderBy(*range(1, len(values.columns) + 1))
    return ordered.limit(limit) if limit else ordered


def value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = RAW_TABLE,
    columns: str = STARS,
    where: str | None = None,
    order: Literal["value", "count"] = "value",
) -> DataFrame:
    """Count rows grouped by the given columns, sorted by value or by descending count."""
    column_names = split_list(columns)
    counts = profiles.count_values(
        scan_table(spark, data_dir, table, where=where), *column_names
    )
    return (
        counts.orderBy(desc("row_count"), *column_names)
        if order == "count"
        else counts.orderBy(*column_names)
    )


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register each table in the directory as a temporary view of the same name, then run a Spark SQL query."""
    store = Store(spark, data_dir)
    for table in {*store.tables(), *resolve_star_store(store).tables()} - {STAR_BUILDS}:
        scan_table(spark, data_dir, table).createOrReplaceTempView(f"`{table}`")
    return spark.sql(query)
