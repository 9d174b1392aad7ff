"""Tests that rerunning or resuming a job gives the same result as a single uninterrupted run."""

import os
import shutil

import pytest

from tests.building import make_raw_row, make_update_row, write_tables
from tests.comparing import assert_rows, collect_rows
from wardscore.operators.graph import connected_components
from wardscore.plans import maintenance, runs
from wardscore.sources.scratch import get_scratch_root
from wardscore.sources.store import Store
from wardscore.warehouse.star import STAR_BUILDS, TABLES


def test_merge_ignores_stale_submission_in_later_feed(spark, tmp_path):
    feeds = [(1, 50, "99", ("99", 1)), (2, 10, "11", ("99", 1)), (3, 60, "7", ("7", 3))]
    for update_id, hour, value, expected in feeds:
        feed = [make_update_row(update_id, hour, linear_mean_value=value)]
        data_dir = write_tables(
            tmp_path, survey_raw=[make_raw_row()], survey_updates=feed
        )
        merged_df = maintenance.merge_survey_updates(spark, data_dir, data_dir)
        assert_rows(merged_df.select("linear_mean_value", "update_id"), [expected])


def test_rerun_after_report_failure_reuses_published_star(spark, tmp_path, monkeypatch):
    def simulate_crash(_):
        raise RuntimeError("made-up crash")

    data_dir = write_tables(tmp_path, survey_raw=[make_raw_row()])
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patched.setattr(runs, "state_coverage", simulate_crash)
        runs.run_state_report(spark, data_dir, data_dir)
    assert_rows(runs.run_state_report(spark, data_dir, data_dir), [("QA", 1, 1, 25.0)])
    assert len(Store(spark, data_dir).versions(STAR_BUILDS)) == 1


@pytest.mark.parametrize(
    "job", [maintenance.merge_stored_fact, maintenance.backfill_null_rates]
)
def test_fact_maintenance_is_idempotent(spark, sample_dir, tmp_path, job):
    for name in ("survey_raw", *(table.name for table in TABLES.values())):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    data_dir, versions = str(tmp_path), []
    for _ in range(2):
        job(spark, data_dir, data_dir)
        versions.append(Store(spark, data_dir).scan(TABLES["fact"].name))
    assert versions[1].columns == TABLES["fact"].schema.names
    assert_rows(versions[1], collect_rows(versions[0]))


def test_connected_components_keeps_only_final_iteration_in_scratch(spark):
    initial_entries = set(os.listdir(get_scratch_root(spark)))
    components_df = connected_components(
        spark.range(20).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert len(set(os.listdir(get_scratch_root(spark))) - initial_entries) == 1
    assert_rows(components_df, [(node, 0) for node in range(1, 21)])
