"""Tests for job outputs, read back as an external consumer would read them."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    make_raw_row,
    make_score_matrix,
    make_score_rows,
    write_tables,
)
from tests.comparing import assert_rows, collect_rows
from wardscore.plans import audits, exploration, reporting, statistics
from wardscore.schemas import FEATURES, SCORES, TARGET
from wardscore.sources.store import Store
from wardscore.sources.tables import read_scores
from wardscore.stats.segments import SegmentationConvergenceError, segment_hospitals


def get_current_version_dir(export_dir: Path) -> Path:
    return export_dir / (export_dir / "CURRENT").read_text().strip()


def read_parts(csv_dir: Path, string_columns: list[str]) -> pd.DataFrame:
    options = {
        "dtype": dict.fromkeys(string_columns, str),
        "keep_default_na": False,
        "na_values": [""],
    }
    parts = [pd.read_csv(part, **options) for part in csv_dir.glob("*.csv")]
    return pd.concat([part for part in parts if len(part)] or parts)


@pytest.mark.parametrize(
    "job",
    [
        reporting.export_hospital_scorecard,
        reporting.export_question_scores,
        reporting.state_scorecard_weighted,
        reporting.top_states_weighted,
        statistics.export_hospital_performance,
        statistics.export_score_correlations,
    ],
)
def test_current_export_matches_job_result(spark, sample_dir, tmp_path, caplog, job):
    caplog.set_level("INFO", "wardscore")
    result_df = job(spark, sample_dir, str(tmp_path))
    [export_dir] = (tmp_path / "exports").iterdir()
    assert str(export_dir / "CURRENT") in caplog.text

    string_columns = [name for name, dtype in result_df.dtypes if dtype == "string"]
    sort_columns = [name for name, dtype in result_df.dtypes if dtype != "double"]
    written, returned = (
        pdf.fillna(dict.fromkeys(string_columns, "")).sort_values(
            sort_columns, ignore_index=True
        )
        for pdf in (
            read_parts(get_current_version_dir(export_dir), string_columns),
            result_df.toPandas(),
        )
    )
    assert len(written)
    pd.testing.assert_frame_equal(written, returned, check_dtype=False)


def test_current_pointer_references_latest_export(spark, tmp_path):
    for n_rows in (1, 2):
        Store(spark, str(tmp_path)).export_csv("numbers", spark.range(n_rows))
        assert (
            len(read_parts(get_current_version_dir(tmp_path / "exports/numbers"), []))
            == n_rows
        )


def test_model_jobs_write_reports(spark, tmp_path):
    matrix = make_score_matrix(200)
    data_dir = write_tables(tmp_path, hospital_scores=make_score_rows(matrix))
    store = Store(spark, data_dir)

    statistics.robust_expected_scores(spark, data_dir, data_dir)
    fit = store.scan("reports/robust_fit").first()
    assert fit.converged and fit.passes > 0 and fit.loss > 0

    labels = np.array(
        [
            row.segment
            for row in sorted(
                statistics.hospital_segments(spark, data_dir, data_dir).collect()
            )
        ]
    )
    centroids = [
        (segment, (labels == segment).sum(), *matrix[labels == segment].mean(axis=0))
        for segment in range(4)
    ]
    assert np.allclose(sorted(collect_rows(store.scan("reports/segments"))), centroids)
    assert store.scan("reports/segment_search").first().settled_share >= 0.99

    projections = np.array(
        sorted(collect_rows(statistics.score_components(spark, data_dir, data_dir)))
    )[:, 1:]
    loadings = np.array(
        collect_rows(
            store.scan("reports/component_loadings").orderBy("component"), *SCORES
        )
    )
    assert np.allclose(
        (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1) @ loadings.T,
        projections,
    )


def test_segmentation_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(SegmentationConvergenceError):
        segment_hospitals(
            read_scores(spark, sample_dir), unsettled_share=0, max_passes=1
        )


def test_ols_by_state_names_coefficients_after_features(spark, tmp_path):
    matrix = make_score_matrix(40)
    slopes = dict(zip(FEATURES, (0.1, 0.15, 0.2, 0.25, 0.3)))
    matrix[:, SCORES.index(TARGET)] = sum(
        slope * matrix[:, SCORES.index(name)] for name, slope in slopes.items()
    )
    fit = statistics.ols_by_state(
        spark, write_tables(tmp_path, hospital_scores=make_score_rows(matrix))
    ).first()
    assert {
        name: fit[name.replace("_score", "_coef")] for name in FEATURES
    } == pytest.approx(slopes)


def test_performance_export_uses_scorecard_output_with_custom_features(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path)
    scorecard_df = reporting.export_hospital_scorecard(spark, sample_dir, output_dir)
    x, y = np.array(
        collect_rows(scorecard_df.select("nurse_score", "recommend_score").dropna())
    ).T
    performance_df = statistics.export_hospital_performance(
        spark, output_dir, features="nurse_score", target="recommend_score"
    )
    residuals = sorted(row.performance_diff for row in performance_df.collect())
    assert residuals == pytest.approx(sorted(y - np.polyval(np.polyfit(x, y, 1), x)))


def test_answer_percent_sums_supports_custom_suffixes(spark, tmp_path):
    answers = {"H_CLEAN_A_P": "70", "H_CLEAN_U_P": "10", "H_CLEAN_SN_P": "5"}
    rows = [
        make_raw_row(source_measure_id=code, answer_percent=percent)
        for code, percent in answers.items()
    ]
    totals_df = audits.answer_percent_sums(
        spark, write_tables(tmp_path, survey_raw=rows), "_A_P, _U_P, _SN_P"
    )
    assert_rows(
        totals_df.select("question_code", "answers", "percent_total"),
        [("H_CLEAN", 3, 85.0)],
    )


def test_exploration_supports_expressions_limit_and_order_by_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        survey_raw=[
            make_raw_row(provider_id=provider)
            for provider in ("10", "9", "9", "09", "11")
        ],
    )
    distinct_df = exploration.distinct_values(
        spark, data_dir, columns="pmod(int(provider_id), 100), state", limit=2
    )
    assert collect_rows(distinct_df) == [(9, "QA"), (10, "QA")]
    assert collect_rows(
        exploration.value_counts(spark, data_dir, columns="provider_id", order="count")
    )[0] == ("9", 2)
