"""Builders for small test tables. All hospitals, places and phone numbers are fictional."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore import schemas
from wardscore.warehouse.star import TABLES, Star

TABLE_SCHEMAS = {
    "survey_raw": schemas.RAW,
    "survey_updates": schemas.UPDATES,
    "survey_csv_lines": schemas.CSV_LINES,
    "hospital_scores": schemas.HOSPITAL_SCORES,
    **{table.name: table.schema for table in TABLES.values()},
}

FEED_START = datetime(2025, 7, 1)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_star(
    spark: SparkSession, **rows_by_role: Iterable[Mapping | Sequence]
) -> Star:
    return Star.of(
        **{
            role: make_df(spark, TABLES[role].schema, rows)
            for role, rows in rows_by_role.items()
        }
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def question(score: str) -> str:
    return f"{schemas.TOPICS[score]} - linear mean score"


def make_raw_row(**overrides: str | None) -> dict:
    """Build a valid raw survey row for a nurse score, then apply any column overrides."""
    return {
        **dict.fromkeys(schemas.RAW_COLUMNS),
        "provider_id": "100",
        "hospital_name": "ELM HOSPITAL",
        "address": "1 ELM ROAD",
        "city": "ELMTON",
        "state": "QA",
        "zip_code": "01234",
        "phone_number": "5550000100",
        "source_measure_id": "PX_NURSE_LIN",
        "survey_question": question("nurse_score"),
        "answer_description": "Mean",
        "patient_survey_star_rating": "Not Applicable",
        "answer_percent": "Not Applicable",
        "linear_mean_value": "90",
        "number_of_completed_surveys": "300",
        "survey_response_rate_percent": "25",
        "measure_start_date": "07/01/22",
        "measure_end_date": "06/30/2023",
        "location": "1 ELM ROAD ELMTON, QA 01234 (40.5, -80.25)",
        **overrides,
    }


def make_update_row(
    update_id: int, hour: float | None, delay_hours: float = 1, **overrides: str | None
) -> dict:
    """Build an update submitted ``hour`` hours after ``FEED_START`` and received ``delay_hours`` later."""
    submitted_at = FEED_START + timedelta(hours=hour or 0)
    return {
        "update_id": update_id,
        "submitted_at": None if hour is None else submitted_at,
        "received_at": submitted_at + timedelta(hours=delay_hours),
        **make_raw_row(**overrides),
    }


def make_fact_row(**overrides: float | str | None) -> dict:
    return {**dict.fromkeys(schemas.FACT_IDS, 1), **overrides}


def csv_line(row: Mapping[str, str | None], quote_all: bool = False) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value is not None and (quote_all or '"' in value or "," in value)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(format_field(row[name]) for name in schemas.RAW_COLUMNS)


def make_score_matrix(
    n_hospitals: int, seed: int = 0, missing_share: float = 0.0
) -> np.ndarray:
    """Generate ten correlated scores per hospital, with many ties."""
    rng = np.random.default_rng(seed)
    scores = (
        80
        + 4 * rng.normal(size=(n_hospitals, 1))
        + 2 * rng.normal(size=(n_hospitals, 10))
    ).clip(0, 100)
    return np.where(
        rng.random(scores.shape) < missing_share, np.nan, np.round(scores * 2) / 2
    )


def make_score_rows(
    matrix: np.ndarray, states: Sequence[str | None] = ("QA",)
) -> list[tuple]:
    """Build score table rows with sequential ids starting at 0 and states assigned round-robin."""
    return [
        (
            hospital_id,
            f"HOSPITAL {hospital_id}",
            "01234",
            states[hospital_id % len(states)],
            *(None if np.isnan(v) else v for v in row),
        )
        for hospital_id, row in enumerate(matrix.tolist())
    ]


def make_scores_df(
    spark: SparkSession, matrix: np.ndarray, states: Sequence[str | None] = ("QA",)
) -> DataFrame:
    return make_df(spark, schemas.HOSPITAL_SCORES, make_score_rows(matrix, states))
