"""Tests for the command-line interface."""

import pytest

from tests.building import make_fact_row, write_tables
from tests.comparing import collect_rows
from wardscore import cli
from wardscore.plans import exploration


def test_runs_job_with_options_and_saves_result(spark, sample_dir, tmp_path, capsys):
    cli.main(["--save", str(tmp_path / "result"), "top_states", sample_dir, "--k", "2"])
    assert "avg_survey_response_rate" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="top_states: .* no finished table named stored_fact"
    ):
        cli.main(["top_states", str(tmp_path)])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["top_states"],
        ["state_scorecard", "data", "--threshold-basis", "days"],
        ["--conf", "x", "top_states", "data"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_tables_can_be_queried_with_options_or_sql(spark, tmp_path):
    fact_rows = [
        make_fact_row(measure_id=measure_id, survey_response_rate_float=rate)
        for measure_id, rate in [(1, 9.0), (2, 8.0), (2, 7.0)]
    ]
    data_dir = write_tables(
        tmp_path, stored_fact=fact_rows * 2, stored_measure=[(2, "B")]
    )
    rates_df = exploration.distinct_values(
        spark,
        data_dir,
        "stored_fact",
        "measure_id, survey_response_rate_float",
        "measure_id = 2",
    )
    assert collect_rows(rates_df) == [(2, 7.0), (2, 8.0)]

    query = "SELECT source_measure_id, count(*) FROM stored_fact JOIN stored_measure USING (measure_id) GROUP BY 1"
    assert collect_rows(exploration.run_sql(spark, data_dir, query)) == [("B", 4)]
