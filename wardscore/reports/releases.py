"""Versioned releases of star schema exports, with control totals for downstream reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, zeroifnull

from wardscore.concurrency import run_concurrently
from wardscore.reports.scorecards import hospital_scorecard
from wardscore.schemas import FEATURES, TARGET
from wardscore.sources.csv_files import read_csv, write_csv
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store
from wardscore.stats.correlation import correlation_matrix
from wardscore.stats.performance import label_performance
from wardscore.stats.regression import ols_fit
from wardscore.warehouse.star import Star

RELEASES = "releases"


@dataclass(frozen=True)
class Release:
    """A published release. ``pointer`` is the stable path of the file that names the current release directory."""

    pointer: str
    manifest: DataFrame


def publish_release(
    star: Star, store: Store, features: Sequence[str] = FEATURES, target: str = TARGET
) -> Release:
    """Write the fact table, scorecard, correlations, performance and manifest as CSV, then update the pointer."""
    release_dir = store.next_version(RELEASES)

    def export(name: str, rows: DataFrame) -> DataFrame:
        write_csv(rows, (release_dir / name).path)
        return read_csv(store.spark, (release_dir / name).path, rows.schema)

    with Scratch(store.spark) as scratch:
        scorecard = scratch.materialize(hospital_scorecard(star))
        exports = {
            "fact": star.fact,
            "scorecard": scorecard,
            "correlations": correlation_matrix(scorecard),
            "performance": label_performance(
                scorecard, ols_fit(scorecard, features, target)
            ),
        }
        written = run_concurrently(
            store.spark,
            *(partial(export, name, rows) for name, rows in exports.items())
        )
    manifest = export(
        "manifest",
        reduce(DataFrame.union, map(_control_totals, exports, written)).repartition(1),
    )
    return Release(store.announce(RELEASES, release_dir), manifest)


def _control_totals(export_name: str, rows: DataFrame) -> DataFrame:
    totals = (
        struct(
            lit(export_name).alias("export_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("value_count"),
            zeroifnull(F.sum(F.abs(name))).alias("abs_total"),
        )
        for name, dtype in rows.dtypes
        if dtype == "double"
    )
    return rows.agg(array(*totals).alias("totals")).select(inline("totals"))
