"""Assertion helpers for comparing job output with expected results."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardscore.concurrency import run_concurrently


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order and float rounding error."""
    actual = _sort_table(result.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.schema.names:
        mismatch = np.flatnonzero(~_values_match(actual[name], expected[name]))[:1]
        assert (
            not mismatch.size
        ), f"{name}: {actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: list[str]
) -> None:
    """Check a job against the query on each data directory, concurrently because one run leaves most cores idle."""

    def check(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"Tables: {data_dir}")
            raise

    run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    other_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(other_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        equal = np.isclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9)
    else:
        equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return equal | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
