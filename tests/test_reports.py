"""Tests for report values, using hand-computed cases, and for report sort order."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import make_fact_row, question, make_star, write_tables
from tests.comparing import assert_rows, collect_rows
from wardscore.plans import audits, reporting
from wardscore.reports import scorecards
from wardscore.schemas import SCORES
from wardscore.sources.store import Store


def test_summary_row_averages_all_states_and_sorts_last(spark, tmp_path):
    rates = {"QD": [20.0], "QC": [20.0], "QB": [30.0], "QA": [39.99, 40.0]}
    data_dir = write_tables(
        tmp_path,
        stored_geography=[
            (country_id, "USA", state) for country_id, state in enumerate(rates)
        ],
        stored_fact=[
            make_fact_row(country_id=country_id, survey_response_rate_percent=rate)
            for country_id, state in enumerate(rates)
            for rate in rates[state]
        ],
    )
    report_df = reporting.top_states_with_overall(spark, data_dir, data_dir)
    assert collect_rows(report_df) == [
        (1, "QA", 40.0),
        (2, "QB", 30.0),
        (3, "QC", 20.0),
        (4, "All States Average", 27.5),
    ]
    (export_path,) = Path(Store(spark, data_dir).location("exports/top_states")).glob(
        "*.csv"
    )
    assert export_path.read_text().splitlines()[::4] == [
        "row_no,state,avg_survey_response_rate",
        "4,All States Average,27.5",
    ]


@pytest.fixture
def three_hospitals(spark):
    """Build a star schema with one hospital per state, having 99 surveys, 100, and 50 in each of two periods."""
    submissions = [(1, 1, 99), (2, 1, 100), (3, 1, 50), (3, 2, 50)]
    return make_star(
        spark,
        geography=[(country_id, "USA", str(country_id)) for country_id in (1, 2, 3)],
        hospital=[(1,), (2,), (3,)],
        measure=[(1, "M", date(2020, 7, 1)), (2, "M", date(2021, 7, 1))],
        survey=[(survey_id, question(score)) for survey_id, score in enumerate(SCORES)],
        fact=[
            (
                hospital_id,
                hospital_id,
                measure_id,
                survey_id,
                survey_count,
                None,
                None,
                None,
                80.0,
            )
            for hospital_id, measure_id, survey_count in submissions * 2
            for survey_id in range(10)
        ],
    )


@pytest.mark.parametrize(
    "scorecard",
    [
        scorecards.hospital_scorecard,
        scorecards.state_scorecard,
        scorecards.hospital_question_scores,
    ],
)
def test_hospital_threshold_basis_deduplicates_submissions(three_hospitals, scorecard):
    def get_qualifying_ids(basis):
        return {
            int(row[0])
            for row in scorecard(three_hospitals, threshold_basis=basis).collect()
        }

    assert get_qualifying_ids("rows") == {1, 2, 3}
    assert get_qualifying_ids("hospital") == {2, 3}
    with pytest.raises(ValueError, match="threshold_basis"):
        get_qualifying_ids("periods")


def test_zero_scores_are_included_for_states_and_excluded_for_hospitals(spark):
    star = make_star(
        spark,
        geography=[(1, "USA", "QA")],
        hospital=[(1,), (2,)],
        survey=[(1, question("nurse_score"))],
        fact=[
            make_fact_row(
                hospital_id=hospital_id,
                linear_mean_value=value,
                number_of_completed_surveys=100,
            )
            for hospital_id, value in [(1, 80.0), (1, 90.0), (1, None), (2, 0.0)]
        ],
    )
    assert_rows(
        scorecards.state_scorecard(star).select("nurse_score", "clean_score"),
        [(56.67, None)],
    )
    assert_rows(
        scorecards.hospital_scorecard(star).select("hospital_id", "nurse_score"),
        [(1, 85.0)],
    )


@pytest.mark.parametrize(
    "job", [audits.completed_survey_counts, audits.measures_per_rate]
)
def test_counts_are_sorted_descending(spark, awkward_dir, job):
    counts = [row[1] for row in job(spark, awkward_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_star_counts_are_sorted_by_rating_and_footnote_with_nulls_first(
    spark, awkward_dir
):
    sort_keys = [
        [(value is not None, value) for value in row[:2]]
        for row in audits.star_footnote_counts(spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
