"""Jobs that incrementally process a landing directory.

Each job processes the files that have arrived since its last run with the same output directory, then stops and
returns the current result, so it can be scheduled. To run continuously, use the classes in ``wardscore.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardscore import schemas
from wardscore.plans.statistics import MODEL_TABLE
from wardscore.sources.deliveries import read_delivery
from wardscore.sources.store import Store
from wardscore.sources.tables import read_scores
from wardscore.stats.regression import LinearModel, ols_fit
from wardscore.streaming.deliveries import DeliveryLoader
from wardscore.streaming.facts import StateScores
from wardscore.streaming.updates import (
    DailySubmissions,
    LatestResults,
    PerformanceLabels,
    StateResponseRates,
)
from wardscore.warehouse.star import read_star

FILES_PER_BATCH = 1000


def follow_deliveries(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append each new CSV file to the raw table exactly once and reconcile the lines of all files loaded so far.

    Each micro-batch reads all available input, so the parts of a file are always processed with its header.
    """
    return DeliveryLoader(Store(spark, output_dir)).catch_up(
        read_delivery(spark.readStream, landing_dir)
    )


def follow_results(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh the latest value of each survey result from the update stream."""
    return LatestResults(Store(spark, output_dir)).catch_up(
        _read_updates_stream(spark, landing_dir, files_per_batch)
    )


def follow_response_rates(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh each state's weighted response rate from the update stream."""
    return StateResponseRates(Store(spark, output_dir)).catch_up(
        _read_updates_stream(spark, landing_dir, files_per_batch)
    )


def follow_submissions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh the daily counts of submitted, redelivered and late updates from the update stream."""
    return DailySubmissions(Store(spark, output_dir)).catch_up(
        _read_updates_stream(spark, landing_dir, files_per_batch)
    )


def follow_performance_labels(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Label new and updated submissions using a model fitted on the score table in ``data_dir``."""
    store = Store(spark, output_dir)
    return PerformanceLabels(store, load_or_fit_model(store, data_dir)).catch_up(
        _read_updates_stream(spark, landing_dir, files_per_batch)
    )


def follow_state_scores(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate new fact rows into the state scores using the dimension tables in ``data_dir``."""
    facts = (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.FACT)
        .parquet(landing_dir)
    )
    return StateScores(Store(spark, output_dir), read_star(spark, data_dir)).catch_up(
        facts
    )


def load_or_fit_model(store: Store, data_dir: str) -> LinearModel:
    """Load the saved model, fitting and saving it on first use so that labels stay comparable across restarts."""
    if not store.exists(MODEL_TABLE):
        ols_fit(read_scores(store.spark, data_dir)).save(store, MODEL_TABLE)
    return LinearModel.load(store, MODEL_TABLE)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def _read_updates_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.UPDATES)
        .parquet(landing_dir)
    )
