"""Read the input tables in a data directory using their declared schemas."""

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore import schemas
from wardscore.functions.parsing import nan_to_null
from wardscore.operators.columns import require_columns
from wardscore.sources.store import Store

log = logging.getLogger(__name__)

RAW_TABLE = "survey_raw"
UPDATES_TABLE = "survey_updates"
CSV_LINES_TABLE = "survey_csv_lines"
SCORES_TABLE = "hospital_scores"
SCORECARD_TABLE = "hospital_scorecard"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table: 23 string columns, with an expected grain of one row per provider, measure and period."""
    return Store(spark, data_dir).scan(RAW_TABLE, schemas.RAW)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed of corrected and new raw rows."""
    return Store(spark, data_dir).scan(UPDATES_TABLE, schemas.UPDATES)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived delivery, with one row per line of each file."""
    return Store(spark, data_dir).scan(CSV_LINES_TABLE, schemas.CSV_LINES)


def read_scores(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read the wide score table, converting NaN scores to null.

    ``table`` defaults to the loaded score table, falling back to the exported hospital scorecard.
    The data may come from another warehouse, so its columns are validated.
    """
    store = Store(spark, data_dir)
    scores = store.scan(
        table
        or next(filter(store.exists, (SCORES_TABLE, SCORECARD_TABLE)), SCORES_TABLE)
    )
    require_columns(scores, schemas.HOSPITAL_SCORES.names)
    return scores.to(schemas.HOSPITAL_SCORES).withColumns(
        {name: nan_to_null(col(name)) for name in schemas.SCORES}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model coefficients, without needing a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def record_metrics(
    store: Store, name: str, metrics: Mapping[str, bool | int | float | None]
) -> None:
    """Log run metrics and write them to the single-row table ``reports/<name>``."""
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
    )
    types = {bool: schemas.BOOLEAN, int: schemas.LONG}
    schema = schemas.schema_of(
        **{
            metric: types.get(type(value), schemas.DOUBLE)
            for metric, value in metrics.items()
        }
    )
    store.replace(
        f"reports/{name}",
        create_local_dataframe(store.spark, [metrics.values()], schema),
    )
