"""End-to-end pipelines from source data to reports."""

from pyspark.sql import DataFrame, SparkSession

from wardscore import schemas
from wardscore.concurrency import run_concurrently
from wardscore.operators.columns import split_list
from wardscore.plans.statistics import DEFAULT_FEATURES
from wardscore.reports.releases import publish_release
from wardscore.reports.response_rates import state_coverage
from wardscore.reports.scorecards import hospital_scorecard
from wardscore.sources.deliveries import load_delivery
from wardscore.sources.store import Store
from wardscore.sources.tables import SCORES_TABLE, read_raw
from wardscore.stats.correlation import correlation_matrix
from wardscore.stats.performance import RESIDUAL, EXPECTED, LABEL, label_performance
from wardscore.warehouse.build import StarBuild
from wardscore.warehouse.star import Star, read_star, star_join


def run_csv_to_performance(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from a directory of CSV files to hospital performance labels.

    Writes the raw table, quarantine table, star schema and score table to the output directory, so every other job
    can use it as ``data_dir``. Also exports the fact table, scorecard, correlation matrix and labels as CSV.
    A rerun overwrites all outputs.
    """
    store = Store(spark, output_dir)
    star = StarBuild(store, load_delivery(delivery_dir, store)).run()
    labelled, _ = run_concurrently(
        spark,
        lambda: _export_statistics(star, store),
        lambda: store.export_csv("fact_survey", star.fact.select(*schemas.FACT.names)),
    )
    enriched = star_join(star, labelled, hospital=["provider_id", "city", "location"])
    hospital_columns = [
        "provider_id",
        "hospital_name",
        "state",
        "city",
        "zip_code",
        "location",
    ]
    return enriched.select(*hospital_columns, schemas.TARGET, EXPECTED, RESIDUAL, LABEL)


def run_state_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema and export each state's weighted response rate, resuming any interrupted run."""
    store = Store(spark, output_dir)
    build = StarBuild(store, read_raw(spark, data_dir), resume=True)
    build.run(report=lambda star: store.publish("state_report", state_coverage(star)))
    return store.scan("state_report")


def publish_warehouse_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = schemas.TARGET,
) -> DataFrame:
    """Publish the fact table, scorecard, correlations and labels as one CSV release, and return its manifest.

    The ``releases/CURRENT`` file in the output directory, whose path is logged, points to the latest release directory.
    """
    return publish_release(
        read_star(spark, data_dir),
        Store(spark, output_dir),
        split_list(features),
        target,
    ).manifest


def _export_statistics(star: Star, store: Store) -> DataFrame:
    scores = store.replace(SCORES_TABLE, hospital_scorecard(star))

    def export_labels() -> DataFrame:
        labelled = label_performance(scores)
        store.export_csv("hospital_performance", labelled)
        return labelled

    labelled, *_ = run_concurrently(
        store.spark,
        export_labels,
        lambda: store.export_csv("hospital_scorecard", scores),
        lambda: store.export_csv("score_correlations", correlation_matrix(scores)),
    )
    return labelled
