"""Tests for the expected-score model and its diagnostics, using in-memory NumPy results as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.building import make_df, make_score_matrix, make_scores_df
from tests.comparing import assert_rows
from wardscore.schemas import FEATURES, SCORES, TARGET
from wardscore.sources.store import Store
from wardscore.stats import diagnostics, performance, regression, robust

X = [SCORES.index(name) for name in FEATURES]
Y = SCORES.index(TARGET)


def build_design_matrix(scores, feature_indices=X):
    """Return the design matrix and target vector, excluding rows with missing values."""
    complete_rows = scores[~np.isnan(scores[:, [*feature_indices, Y]]).any(axis=1)]
    return (
        np.c_[np.ones(len(complete_rows)), complete_rows[:, feature_indices]],
        complete_rows[:, Y],
    )


def fit_least_squares(design, target):
    """Fit a least-squares model and return its coefficients and R-squared."""
    coefficients = np.linalg.pinv(design) @ target
    return coefficients, 1 - np.var(target - design @ coefficients) / np.var(target)


@pytest.fixture(scope="module")
def scores():
    return make_score_matrix(300, missing_share=0.03)


def test_ols_recovers_exact_coefficients_and_drops_incomplete_rows(spark):
    rows = [
        (a, b, 3.0 + 2 * a - b)
        for a, b in [(1.0, 5.0), (2.0, 3.0), (4.0, 4.0), (7.0, 1.0)]
    ]
    df = make_df(
        spark,
        "a double, b double, y double",
        [*rows, (1.0, None, 50.0), (np.nan, 1.0, 50.0)],
    )
    model = regression.ols_fit(df, ["a", "b"], "y")
    assert (model.intercept, *model.coefficients) == pytest.approx((3, 2, -1))


def test_model_save_load_round_trip(spark, scores):
    model = regression.ols_fit(make_scores_df(spark, scores))
    store = Store(spark)
    model.save(store, "model")
    assert regression.LinearModel.load(store, "model") == model


@pytest.mark.parametrize(
    "flaw",
    [
        "repeated feature",
        "summed feature",
        "constant feature",
        "constant target",
        "three rows",
    ],
)
def test_predictions_match_numpy_for_degenerate_inputs(spark, flaw):
    scores = make_score_matrix(3 if flaw == "three rows" else 60)
    if flaw == "repeated feature":
        scores[:, 1] = scores[:, 0]
    elif flaw == "summed feature":
        scores[:, 2] = scores[:, 0] / 3 + scores[:, 1] / 7
    elif flaw != "three rows":
        scores[:, Y if flaw == "constant target" else 0] = 84.33
    design, target = build_design_matrix(scores)
    labelled_df = performance.label_performance(
        make_scores_df(spark, scores).repartition(5)
    )
    predicted = labelled_df.toPandas().sort_values("hospital_id").expected_overall_score
    np.testing.assert_allclose(
        predicted, design @ np.linalg.pinv(design, 1e-12) @ target, atol=1e-8
    )


def test_difference_at_threshold_is_labelled_as_expected(spark):
    labels = {
        -2.01: "Underperforming",
        -2.0: "As Expected",
        2 + 1e-14: "As Expected",
        2.01: "Overperforming",
    }
    differences_df = make_df(
        spark, "d double", [(difference,) for difference in labels]
    )
    assert (
        dict(
            differences_df.select(
                "d", performance.performance_label(col("d"))
            ).collect()
        )
        == labels
    )


def test_coefficients_and_standard_errors(spark, scores):
    design, target = build_design_matrix(scores)
    coefficients, r_squared = fit_least_squares(design, target)
    variance = np.sum((target - design @ coefficients) ** 2) / (len(target) - 6)
    result_pdf = diagnostics.coefficient_table(make_scores_df(spark, scores)).toPandas()
    assert result_pdf.term.tolist() == ["intercept", *FEATURES]
    assert set(result_pdf.hospitals) == {len(target)}
    np.testing.assert_allclose(result_pdf.coefficient, coefficients, rtol=1e-9)
    np.testing.assert_allclose(
        result_pdf.std_error,
        np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design))),
        rtol=1e-9,
    )
    np.testing.assert_allclose(result_pdf.r_squared, r_squared, rtol=1e-9)


def test_ols_by_group_fits_one_model_per_state(spark, scores):
    states = ["QA"] * 200 + [None] * 60 + ["few"] * 11 + ["dependent"] * 29
    scores = scores.copy()
    scores[-29:, 1] = scores[-29:, 0]
    fits = {
        row.state: row
        for row in regression.ols_by_group(
            make_scores_df(spark, scores, states), "state", 12
        ).collect()
    }

    assert fits.keys() == {"QA", None, "dependent"}
    assert fits["dependent"].intercept is None
    for state, state_scores in (("QA", scores[:200]), (None, scores[200:260])):
        design, target = build_design_matrix(state_scores)
        coefficients, r_squared = fit_least_squares(design, target)
        fit = fits[state]
        assert fit.rows == len(target)
        np.testing.assert_allclose(
            [fit.intercept, *fit.coefficients, fit.r_squared],
            [*coefficients, r_squared],
            atol=1e-9,
        )


def test_cross_validation_holds_out_each_fold(spark, scores):
    scores_df = make_scores_df(spark, scores).withColumn(
        "hospital_id", col("hospital_id") - 100
    )
    folds = diagnostics.cross_validate(scores_df).collect()
    assert sorted(row.fold for row in folds) == [0, 1, 2, 3, 4]
    for fold, *metrics in folds:
        in_fold = np.arange(len(scores)) % 5 == fold
        training, (design, target) = build_design_matrix(
            scores[~in_fold]
        ), build_design_matrix(scores[in_fold])
        errors = target - design @ fit_least_squares(*training)[0]
        assert metrics == pytest.approx(
            [
                len(training[1]),
                len(target),
                np.sqrt(np.mean(errors**2)),
                np.mean(abs(errors)),
            ]
        )


def test_cross_validation_returns_null_metrics_for_single_fold(spark):
    assert_rows(
        diagnostics.cross_validate(make_scores_df(spark, make_score_matrix(1))),
        [(0, 0, 1, None, None)],
    )


def test_forward_selection_picks_best_candidate_at_each_step(spark, scores):
    complete_rows = scores[~np.isnan(scores).any(axis=1)]
    candidates = [name for name in SCORES if name != TARGET]
    steps, selected = (
        diagnostics.forward_selection(
            make_scores_df(spark, scores), candidates
        ).collect(),
        [],
    )
    assert [row.step for row in steps] == list(range(1, 10))
    for row in steps:
        subsets = {
            name: [*selected, SCORES.index(name)]
            for name in candidates
            if SCORES.index(name) not in selected
        }
        r2 = {
            name: fit_least_squares(*build_design_matrix(complete_rows, cols))[1]
            for name, cols in subsets.items()
        }
        assert (row.feature, row.r_squared) == (
            max(r2, key=r2.get),
            pytest.approx(max(r2.values())),
        )
        selected = subsets[row.feature]


def test_forward_selection_breaks_ties_by_name_and_requires_minimum_rows(spark):
    scores = make_score_matrix(40)
    scores[:, SCORES.index("nurse_score")] = scores[:, SCORES.index("clean_score")]
    tied_features = ["nurse_score", "clean_score"]
    assert (
        diagnostics.forward_selection(make_scores_df(spark, scores), tied_features)
        .first()
        .feature
        == "clean_score"
    )
    assert diagnostics.forward_selection(
        make_scores_df(spark, scores[:3]), tied_features
    ).isEmpty()


@pytest.mark.parametrize(("noise", "hospitals"), [(0.0, 300), (60.0, 300), (60.0, 9)])
def test_huber_fit_converges_to_stationary_point(spark, noise, hospitals):
    scores = make_score_matrix(hospitals)
    scores[:, Y] += noise * np.random.default_rng(1).normal(size=hospitals)
    scores[::15, Y] = 0
    fit = robust.huber_fit(make_scores_df(spark, scores))

    design, target = build_design_matrix(scores)
    residuals = target - design @ [fit.model.intercept, *fit.model.coefficients]
    assert fit.converged
    np.testing.assert_allclose(
        design.T @ residuals.clip(-2, 2) / hospitals, 0, atol=1e-6
    )
    assert fit.loss == pytest.approx(
        np.where(abs(residuals) <= 2, residuals**2 / 2, 2 * abs(residuals) - 2).sum()
    )


def test_huber_fit_reports_non_convergence(spark, scores):
    assert not robust.huber_fit(make_scores_df(spark, scores), max_passes=1).converged
