"""Tests for correlations, clustering, PCA and estimators, using brute-force results or held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.building import make_df, make_raw_row, make_score_matrix, make_scores_df
from tests.comparing import assert_rows
from wardscore import schemas
from wardscore.plans import statistics
from wardscore.schemas import FEATURES, SCORES, TARGET
from wardscore.sources.store import Store
from wardscore.stats import components, imputation, nonlinear, segments, stars

TARGET_INDEX = SCORES.index(TARGET)


def collect_sorted_by_hospital(df):
    return df.toPandas().sort_values("hospital_id", ignore_index=True)


def test_correlation_export_rejects_missing_score_column(spark, tmp_path):
    Store(spark, str(tmp_path)).replace(
        "hospital_scores",
        make_scores_df(spark, make_score_matrix(3)).drop("quiet_score"),
    )
    with pytest.raises(ValueError, match="quiet_score"):
        statistics.export_score_correlations(spark, str(tmp_path))


def test_pca_matches_numpy_svd(spark):
    scores = make_score_matrix(200, missing_share=0.02)
    complete_cases = scores[~np.isnan(scores).any(axis=1)]
    standardized = (complete_cases - complete_cases.mean(axis=0)) / complete_cases.std(
        axis=0, ddof=1
    )
    _, singular_values, axes = np.linalg.svd(standardized)
    axes = np.array([axis * np.sign(axis[abs(axis).argmax()]) for axis in axes[:3]])

    result = components.principal_components(make_scores_df(spark, scores))
    np.testing.assert_allclose(
        collect_sorted_by_hospital(result.hospitals)[["pc1", "pc2", "pc3"]],
        standardized @ axes.T,
        atol=1e-9,
    )
    loadings = result.loadings.toPandas()
    np.testing.assert_allclose(loadings[list(SCORES)], axes, atol=1e-9)
    np.testing.assert_allclose(
        loadings.variance_share, singular_values[:3] ** 2 / np.sum(singular_values**2)
    )


def test_pca_is_empty_for_constant_score_or_too_few_hospitals(spark):
    with_constant = np.c_[make_score_matrix(20)[:, :9], np.full(20, 84.33)]
    for scores in (with_constant, make_score_matrix(3)):
        assert components.principal_components(
            make_scores_df(spark, scores)
        ).hospitals.isEmpty()


@pytest.mark.parametrize(
    "scores",
    [
        make_score_matrix(401),
        np.r_[np.full((50, 10), 80.1), make_score_matrix(3)],
        np.r_[make_score_matrix(100), np.zeros((2, 10))],
    ],
    ids=["ordinary", "nearly all alike", "outliers"],
)
def test_segmentation_converges_and_is_no_worse_than_overall_score_quartiles(
    spark, scores
):
    result = segments.segment_hospitals(make_scores_df(spark, scores))
    hospitals = collect_sorted_by_hospital(result.hospitals)
    assert set(hospitals.segment) == {0, 1, 2, 3}
    assert hospitals.groupby(list(SCORES)).segment.nunique().max() == 1

    centroids = np.array(
        [scores[hospitals.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(scores[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        hospitals.distance, distances[hospitals.index, hospitals.segment], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == hospitals.segment) >= 0.97
    quartiles = np.array_split(
        scores[np.argsort(scores[:, TARGET_INDEX], kind="stable")], 4
    )
    assert np.sum(hospitals.distance**2) <= sum(
        np.sum((quartile - quartile.mean(axis=0)) ** 2) for quartile in quartiles
    )

    summary = result.segments.toPandas()
    assert summary.hospitals.tolist() == np.bincount(hospitals.segment).tolist()
    np.testing.assert_allclose(summary[list(SCORES)], centroids)


def test_two_distinct_score_vectors_produce_two_segments(spark):
    hospitals = collect_sorted_by_hospital(
        segments.segment_hospitals(
            make_scores_df(spark, np.tile(make_score_matrix(2), (5, 1)))
        ).hospitals
    )
    assert hospitals.segment.nunique() == 2
    assert hospitals.distance.max() < 1e-9


def test_polynomial_model_fits_nonlinear_data_without_test_target_leakage(spark):
    def predict(scores):
        return nonlinear.polynomial_predictions(
            make_scores_df(spark, scores), col("hospital_id") % 5 == 0
        )

    scores = make_score_matrix(2000)
    scores[:, TARGET_INDEX] -= 0.15 * (scores[:, 0] - 80) ** 2
    baseline_df = predict(scores)
    errors = nonlinear.held_out_errors(baseline_df).first()
    assert errors.test_rows == 400
    assert errors.nonlinear_rmse < 0.7 * errors.linear_rmse

    scores[::5, TARGET_INDEX] = 0
    np.testing.assert_allclose(
        collect_sorted_by_hospital(predict(scores)).expected_overall_score,
        collect_sorted_by_hospital(baseline_df).expected_overall_score,
    )


def test_polynomial_model_is_no_worse_than_linear_on_realistic_scores(
    spark, large_dir, tmp_path
):
    predictions = collect_sorted_by_hospital(
        statistics.nonlinear_expected_scores(spark, large_dir, str(tmp_path))
    )
    scores = pd.read_parquet(f"{large_dir}/hospital_scores.parquet").sort_values(
        "hospital_id"
    )
    scores = scores.dropna(subset=[*FEATURES, TARGET])
    design_matrix = np.c_[np.ones(len(scores)), scores[list(FEATURES)]]
    target = scores[TARGET].to_numpy()
    is_test = (scores.hospital_id % 5 == 0).to_numpy()
    linear_pred = (
        design_matrix @ np.linalg.lstsq(design_matrix[~is_test], target[~is_test])[0]
    )
    rmses = [
        np.sqrt(np.mean((target - pred)[is_test] ** 2))
        for pred in (linear_pred, predictions.expected_overall_score)
    ]

    assert (predictions.is_test == is_test).all()
    assert rmses[1] <= rmses[0]
    assert Store(spark, str(tmp_path)).scan("reports/nonlinear_fit").first()[
        1:
    ] == pytest.approx(rmses)


def test_score_imputation_outperforms_mean_baseline(spark):
    true_scores = make_score_matrix(1500)
    observed_scores = make_score_matrix(1500, missing_share=0.1)
    observed_scores[0] = np.nan
    estimates = imputation.impute_missing_scores(
        make_scores_df(spark, observed_scores)
    ).toPandas()
    imputed_indices = estimates.hospital_id, estimates.score.map(SCORES.index)

    assert (
        len(estimates) == np.isnan(observed_scores).sum()
        and np.isnan(observed_scores[imputed_indices]).all()
    )
    assert estimates.estimate.between(0, 100).all()
    assert np.std(estimates.estimate - true_scores[imputed_indices]) < 0.6 * np.std(
        true_scores[imputed_indices]
    )


def test_all_null_score_column_is_imputed(spark):
    scores = np.c_[np.full(5, np.nan), np.full(5, 70.0), make_score_matrix(5)[:, 2:]]
    assert_rows(
        imputation.impute_missing_scores(make_scores_df(spark, scores)),
        [(n, SCORES[0], 50.0) for n in range(5)],
    )


def test_star_rating_estimates_outperform_majority_class_baseline(
    spark, large_dir, tmp_path
):
    estimates = statistics.estimate_missing_stars(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    assert estimates.estimated_stars.between(1, 5).all()
    rated = estimates.dropna(subset="actual_stars")
    test_set = rated[rated.is_test]
    majority_class = rated[~rated.is_test].actual_stars.mode()[0]
    accuracy = np.mean(test_set.estimated_stars == test_set.actual_stars)

    assert len(test_set) >= 100
    assert accuracy > np.mean(test_set.actual_stars == majority_class)
    assert Store(spark, str(tmp_path)).scan(
        "reports/star_estimates"
    ).first().accuracy == pytest.approx(accuracy)


def test_star_rating_model_fits_on_training_submissions_only(spark):
    def make_submission_rows(provider, percent, rating):
        return [
            make_raw_row(
                provider_id=provider,
                source_measure_id="PX_A_P1",
                answer_percent=percent,
            ),
            make_raw_row(
                provider_id=provider,
                source_measure_id="PX_ALL_STAR",
                patient_survey_star_rating=rating,
            ),
        ]

    training_rows = [
        row
        for n in range(50)
        for row in make_submission_rows(f"{n}0", str(50 + 10 * (n % 5)), str(1 + n % 5))
    ]
    cases = [
        ("test1", "90", "1"),
        ("unrated", "50", "9"),
        ("silent", "n/a", "3"),
        (None, "50", "1"),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW,
        training_rows
        + [row for case in cases for row in make_submission_rows(*case)] * 2,
    )
    estimates_df = stars.estimate_stars(raw_df, col("provider_id").endswith("1")).where(
        "provider_id NOT LIKE '%0'"
    )
    assert_rows(
        estimates_df.drop("measure_end_date"),
        [("test1", 1, True, 5), ("unrated", None, False, 1)],
    )


@pytest.mark.parametrize(
    "job",
    [
        statistics.ols_by_state,
        statistics.ols_cross_validation,
        statistics.forward_feature_selection,
        statistics.robust_expected_scores,
        statistics.nonlinear_expected_scores,
        statistics.hospital_segments,
        statistics.score_components,
        statistics.estimate_missing_scores,
        statistics.estimate_missing_stars,
        statistics.approx_score_quantiles,
        statistics.stratified_hospital_sample,
        statistics.bootstrap_state_intervals,
    ],
)
def test_model_job_handles_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, job
):
    assert job(spark, awkward_dir).collect()
    assert not job(spark, empty_dir).collect()
