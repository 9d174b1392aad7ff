"""Tests for streaming jobs across micro-batches, restarts and crashes between a batch write and its commit."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    make_arrow_table,
    csv_line,
    make_fact_row,
    make_df,
    question,
    make_raw_row,
    make_score_matrix,
    make_score_rows,
    make_update_row,
    write_tables,
)
from tests.comparing import assert_rows
from wardscore import schemas
from wardscore.plans import maintenance, modeling, streams
from wardscore.schemas import FEATURES, LONG, SCORES, TARGET, TEXT, schema_of
from wardscore.sources.deliveries import HEADER
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw
from wardscore.streaming.sinks import BatchTable, UpsertTable
from wardscore.streaming.updates import LatestResults, StateResponseRates


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def land(landing):
    file_ids = count()

    def write_file(*rows, schema=schemas.UPDATES):
        pq.write_table(
            make_arrow_table(schema, rows), landing / f"{next(file_ids)}.parquet"
        )

    return write_file


@pytest.fixture
def follow(spark, landing, tmp_path, monkeypatch):
    """Return a job runner for the landing directory; with ``crash``, it fails after a batch write, then restarts."""
    original_write = BatchTable.write

    def write_then_crash(*args):
        original_write(*args)
        raise RuntimeError("made-up crash")

    def run_job(job, *args, crash=False):
        if crash:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patched.setattr(BatchTable, "write", write_then_crash)
                run_job(job, *args)
        options = {} if job is streams.follow_deliveries else {"files_per_batch": 1}
        return job(spark, str(landing), str(tmp_path / "out"), *args, **options)

    return run_job


def test_upserts_are_consistent_across_snapshots_and_replayed_batches(spark):
    schema = schema_of(key=TEXT, value=LONG)
    table = UpsertTable(Store(spark), "values", schema, ["key"], snapshot_every=2)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, changes in [
        (0, {"a": 1, None: 2}),
        (1, {"a": 3}),
        (1, {"a": 3}),
        (2, {None: 4, "b": 5}),
        (3, {}),
        (4, {"a": None}),
    ]:
        table.upsert(make_df(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert_rows(table.read(), list(expected.items()))


def test_each_file_is_loaded_once(landing, follow):
    first_line = csv_line(make_raw_row())
    second_line = csv_line(make_raw_row(provider_id="200"))
    (landing / "a.csv").write_text(
        "\n".join([HEADER, first_line, first_line, second_line, "not a record"])
    )
    assert_rows(follow(streams.follow_deliveries), [("a.csv", True, 3, 1, 2)])

    (landing / "b.csv").write_text(f"{first_line}\n{second_line}")
    (landing / "c.csv").write_text(HEADER)
    expected = [
        ("a.csv", True, 3, 1, 2),
        ("b.csv", False, 0, 2, 0),
        ("c.csv", True, 0, 0, 0),
    ]
    assert_rows(follow(streams.follow_deliveries, crash=True), expected)


def test_late_and_duplicate_updates_do_not_overwrite_latest_result(
    spark, tmp_path, land, follow
):
    columns = ["update_id", "versions", "linear_mean_value"]
    land(
        make_update_row(1, hour=500, linear_mean_value="81"),
        make_update_row(2, hour=None),
    )
    assert_rows(follow(streams.follow_results).select(*columns), [(1, 1, 81.0)])

    land(
        make_update_row(1, hour=500, linear_mean_value="81"),
        make_update_row(3, hour=0, delay_hours=900, linear_mean_value="70"),
    )
    assert_rows(
        follow(streams.follow_results, crash=True).select(*columns), [(1, 2, 81.0)]
    )

    land(make_update_row(4, hour=500, linear_mean_value="Not Available"))
    assert_rows(follow(streams.follow_results).select(*columns), [(4, 3, None)])
    assert_rows(
        LatestResults(Store(spark, str(tmp_path / "out")))
        .quarantine.read()
        .select("update_id"),
        [(2,)],
    )


def test_revised_submission_is_retracted_from_previous_state_totals(land, follow):
    land(
        make_update_row(1, hour=1),
        make_update_row(
            2, hour=1, provider_id="200", state="QB", survey_response_rate_percent="30"
        ),
    )
    assert_rows(
        follow(streams.follow_response_rates),
        [("QA", 1, 300, 25.0), ("QB", 1, 300, 30.0)],
    )

    land(
        make_update_row(3, hour=2, state="QB", number_of_completed_surveys="100"),
        make_update_row(4, hour=3, survey_response_rate_percent="9%"),
    )
    assert_rows(
        follow(streams.follow_response_rates, crash=True), [("QB", 2, 400, 28.75)]
    )


def test_response_rates_ignore_stale_versions_and_avoid_python_workers(
    spark, landing, land, capsys
):
    land(make_update_row(2, hour=2, state=None))
    job = StateResponseRates(Store(spark))
    (query,) = job.start(spark.readStream.schema(schemas.UPDATES).parquet(str(landing)))
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    assert "Pandas" not in plan and "Arrow" not in plan

    land(
        make_update_row(1, hour=1, survey_response_rate_percent="90"),
        make_update_row(2, hour=2, state=None),
    )
    assert_rows(
        job.catch_up(spark.readStream.schema(schemas.UPDATES).parquet(str(landing))),
        [(None, 1, 300, 25.0)],
    )


def test_updates_are_counted_by_submission_date(land, follow):
    land(
        make_update_row(1, hour=23.9, delay_hours=24),
        make_update_row(2, hour=480, state=None),
    )
    follow(streams.follow_submissions)
    late_update = make_update_row(3, hour=0, delay_hours=24.001)
    land(
        make_update_row(1, hour=23.9, delay_hours=24),
        late_update,
        late_update,
        make_update_row(4, hour=None),
    )
    expected = [(date(2025, 7, 1), "QA", 2, 2, 1), (date(2025, 7, 21), None, 1, 0, 0)]
    assert_rows(follow(streams.follow_submissions, crash=True), expected)


def test_label_is_emitted_when_scores_are_complete_and_updated_on_correction(
    tmp_path, land, follow
):
    def make_score_update(update_id, name, value):
        return make_update_row(
            update_id,
            hour=update_id,
            survey_question=question(name),
            linear_mean_value=value,
        )

    scores = make_score_matrix(40)
    scores[:, SCORES.index(TARGET)] = scores[:, SCORES.index("nurse_score")]
    data_dir = write_tables(tmp_path / "data", hospital_scores=make_score_rows(scores))
    land(*(make_score_update(i, name, "80") for i, name in enumerate(FEATURES)))
    assert follow(streams.follow_performance_labels, data_dir).isEmpty()

    write_tables(tmp_path / "data", hospital_scores=[])
    land(make_score_update(10, TARGET, "85"))
    assert (
        follow(streams.follow_performance_labels, data_dir).first().performance_label
        == "Overperforming"
    )
    land(
        make_score_update(11, "nurse_score", "90"),
        make_score_update(12, "nurse_score", "0"),
    )
    (row,) = follow(streams.follow_performance_labels, data_dir, crash=True).collect()
    assert (row.performance_diff, row.performance_label) == (
        pytest.approx(-5),
        "Underperforming",
    )


def test_state_scores_aggregate_each_batch_exactly_once(tmp_path, land, follow):
    data_dir = write_tables(
        tmp_path / "data",
        stored_geography=[(1, "USA", "QA")],
        stored_survey=[(1, question(TARGET))],
    )
    land(
        make_fact_row(linear_mean_value=84.16, number_of_completed_surveys=300),
        make_fact_row(linear_mean_value=0.0),
        schema=schemas.FACT,
    )
    assert_rows(
        follow(streams.follow_state_scores, data_dir), [("QA", TARGET, 1, 84.16, 84.16)]
    )

    land(
        make_fact_row(linear_mean_value=84.17),
        make_fact_row(linear_mean_value=50.0, country_id=9),
        schema=schemas.FACT,
    )
    assert_rows(
        follow(streams.follow_state_scores, data_dir, crash=True),
        [("QA", TARGET, 2, 84.17, 84.16)],
    )


def test_streamed_rows_appear_in_raw_table_exactly_once(
    spark, tmp_path, landing, follow
):
    data_dir = write_tables(
        tmp_path / "out", survey_raw=[make_raw_row(provider_id="1")]
    )
    (landing / "a.csv").write_text(
        f"{HEADER}\n{csv_line(make_raw_row(provider_id='2'))}"
    )
    follow(streams.follow_deliveries)
    assert modeling.build_star_schema(spark, data_dir, data_dir).count() == 2

    maintenance.merge_survey_updates(spark, data_dir, data_dir)
    (landing / "b.csv").write_text(
        f"{HEADER}\n{csv_line(make_raw_row(provider_id='3'))}"
    )
    assert_rows(
        follow(streams.follow_deliveries),
        [("a.csv", True, 1, 0, 1), ("b.csv", True, 1, 0, 1)],
    )
    assert_rows(
        read_raw(spark, data_dir).select("provider_id"), [("1",), ("2",), ("3",)]
    )


@pytest.mark.parametrize(
    ("job", "state_rows"), [(LatestResults, [1, 2]), (StateResponseRates, [1])]
)
def test_state_store_holds_one_row_per_key(spark, landing, land, job, state_rows):
    for _ in range(3):
        land(*[make_update_row(1, hour=1), make_update_row(2, hour=2, state=None)] * 50)
    queries = job(Store(spark)).start(
        spark.readStream.schema(schemas.UPDATES).parquet(str(landing)),
        availableNow=True,
    )
    for query in queries:
        query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    ] == state_rows


def test_last_batch_id_uses_logarithmic_number_of_lookups(spark, monkeypatch):
    checked_ids = []
    monkeypatch.setattr(
        BatchTable,
        "has",
        lambda _, batch_id: checked_ids.append(batch_id) or batch_id <= 70_000,
    )
    assert (
        BatchTable(Store(spark), "values", schema_of(value=LONG)).last_batch_id()
        == 70_000
    )
    assert len(checked_ids) < 40
