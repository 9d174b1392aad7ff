"""Jobs that load CSV files into tables and parse the raw table into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.operators.columns import require_columns
from wardscore.schemas import HOSPITAL_SCORES
from wardscore.sources import csv_files, deliveries
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE, SCORES_TABLE, read_csv_lines, read_raw
from wardscore.warehouse.cleaning import clean_rows


def load_survey_csv(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table from a directory of CSV files, and quarantine invalid lines."""
    return deliveries.load_delivery(delivery_dir, Store(spark, output_dir))


def load_multiline_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table from survey CSV files that may have multiline values, failing on malformed input."""
    return Store(spark, output_dir).replace(
        RAW_TABLE, csv_files.read_survey_csv(spark, csv_path, multi_line=True)
    )


def load_scores_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite the score table with an external hospital scorecard, as input for the statistics jobs.

    ``multi_line`` allows line breaks inside values, but limits parallelism to one task per file.
    """
    scores = csv_files.read_scores_csv(spark, csv_path, multi_line=multi_line)
    require_columns(scores, ["hospital_id"])
    return Store(spark, output_dir).replace(SCORES_TABLE, scores.to(HOSPITAL_SCORES))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid lines of an archived delivery, with their rejection reasons."""
    rejected = deliveries.get_rejected_lines(
        deliveries.validate_archive(read_csv_lines(spark, data_dir))
    )
    return Store(spark, output_dir).replace(deliveries.QUARANTINE_TABLE, rejected)


def clean_survey_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows with parsed numbers and dates, flagging small samples and unparseable values."""
    return Store(spark, output_dir).replace(
        "survey_clean", clean_rows(read_raw(spark, data_dir))
    )
