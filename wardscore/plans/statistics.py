"""Jobs that correlate, model, rank and sample the hospital scores.

The expected-score model is an OLS regression of the overall score on the nurse, doctor, staff, cleanliness
and quietness scores, fitted on hospitals that have all six. Some jobs accept comma-separated ``features`` and a
``target`` to override these defaults. ``scores_table`` is the name of the input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardscore.operators.columns import split_list
from wardscore.reports.dashboards import period_scores
from wardscore.reports.scorecards import hospital_scorecard
from wardscore.schemas import FEATURES, SCORES, TARGET
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw, read_scores, record_metrics
from wardscore.stats import (
    components,
    correlation,
    diagnostics,
    imputation,
    nonlinear,
    performance,
    regression,
    robust,
    sampling,
    segments,
    standing,
    stars,
)
from wardscore.stats.performance import (
    RESIDUAL,
    EXPECTED,
    LABEL,
    THRESHOLD,
    label_performance,
)
from wardscore.warehouse.star import read_star

MODEL_TABLE = "expected_score_model"
DEFAULT_FEATURES = ",".join(FEATURES)

_OTHER_SCORES = tuple(score for score in SCORES if score != TARGET)
_TARGET_PAIRS = tuple((score, TARGET) for score in _OTHER_SCORES)


def export_score_correlations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_table: str | None = None,
) -> DataFrame:
    """Export the Pearson correlation matrix of the ten scores, with row labels."""
    matrix = correlation.correlation_matrix(read_scores(spark, data_dir, scores_table))
    return Store(spark, output_dir).publish("score_correlations", matrix)


def target_correlations(
    spark: SparkSession,
    data_dir: str,
    scores_table: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Rank the scores by their correlation with the overall score."""
    return correlation.ranked_by_correlation(
        read_scores(spark, data_dir, scores_table), target=target
    )


def state_target_correlations(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Compute each score's Pearson correlation with the overall score, by state."""
    return correlation.pearson(
        read_scores(spark, data_dir, scores_table), _TARGET_PAIRS, by=["state"]
    ).drop("other")


def rank_correlations(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Correlate each score with the overall score using Spearman correlation, which is robust to outliers."""
    return correlation.spearman(
        read_scores(spark, data_dir, scores_table), _TARGET_PAIRS
    ).drop("other")


def export_hospital_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Export the expected overall score and performance label of every hospital with complete scores."""
    scores = read_scores(spark, data_dir, scores_table)
    labelled = label_performance(
        scores, regression.ols_fit(scores, split_list(features), target), threshold
    )
    Store(spark, output_dir).export_csv("hospital_performance", labelled)
    return labelled


def top_performers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """List the hospitals furthest above and furthest below their expected overall score."""
    labelled = _fit_and_label(
        read_scores(spark, data_dir, scores_table), features, target
    )
    residuals = labelled.select(
        "hospital_id", "hospital_name", "state", target, EXPECTED, RESIDUAL
    )
    return performance.extreme_performers(residuals, k)


def top_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    scores_table: str | None = None,
) -> DataFrame:
    """Write the performance table for hospitals with complete scores and return its largest residuals."""
    labelled = label_performance(read_scores(spark, data_dir, scores_table))
    stored = Store(spark, output_dir).replace("hospital_performance", labelled)
    return performance.largest_residuals(stored, k)


def performance_by_state(
    spark: SparkSession,
    data_dir: str,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Count each state's over- and underperformers under the national model."""
    return performance.label_counts(
        _fit_and_label(read_scores(spark, data_dir, scores_table), features, target),
        "state",
    )


def persistent_performers(
    spark: SparkSession, data_dir: str, min_periods: int = 2
) -> DataFrame:
    """Label every raw submission and find providers that consistently over- or underperform across periods."""
    return performance.summarize_label_history(
        period_scores(read_raw(spark, data_dir)), min_periods
    )


def ols_coefficients(
    spark: SparkSession,
    data_dir: str,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Return the model's coefficients, standard errors and goodness of fit."""
    return diagnostics.coefficient_table(
        read_scores(spark, data_dir, scores_table), split_list(features), target
    )


def hospital_influence(
    spark: SparkSession,
    data_dir: str,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Compute each hospital's leverage and Cook's distance."""
    influence = diagnostics.compute_influence(
        read_scores(spark, data_dir, scores_table), split_list(features), target
    )
    return influence.select("hospital_id", "leverage", "cooks_distance")


def ols_by_state(
    spark: SparkSession,
    data_dir: str,
    min_hospitals: int = 12,
    scores_table: str | None = None,
) -> DataFrame:
    """Fit a separate model for each state that has enough hospitals with complete scores."""
    fits = regression.ols_by_group(
        read_scores(spark, data_dir, scores_table), "state", min_hospitals
    )
    slopes = (
        col("coefficients")[i].alias(name.replace("_score", "_coef"))
        for i, name in enumerate(FEATURES)
    )
    return fits.select(
        "state",
        col("rows").alias("hospitals"),
        regression.INTERCEPT,
        *slopes,
        "r_squared"
    )


def ols_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    scores_table: str | None = None,
    features: str = DEFAULT_FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Estimate the model's out-of-sample error with k-fold cross-validation."""
    scores = read_scores(spark, data_dir, scores_table)
    return diagnostics.cross_validate(
        scores, folds, features=split_list(features), target=target
    )


def forward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    scores_table: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Rank the other nine scores as predictors of the overall score using forward selection."""
    candidates = [score for score in SCORES if score != target]
    return diagnostics.forward_selection(
        read_scores(spark, data_dir, scores_table), candidates, target
    )


def label_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_table: str | None = None,
) -> DataFrame:
    """Fit and save a model on the score table, then reload it to label the hospitals in the star schema."""
    store = Store(spark, output_dir)
    regression.ols_fit(read_scores(spark, data_dir, scores_table)).save(
        store, MODEL_TABLE
    )
    model = regression.LinearModel.load(store, MODEL_TABLE)
    labelled = label_performance(hospital_scorecard(read_star(spark, data_dir)), model)
    return labelled.select(
        "hospital_id", "zip_code", "state", TARGET, EXPECTED, RESIDUAL, LABEL
    )


def robust_expected_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_table: str | None = None,
) -> DataFrame:
    """Predict overall scores with Huber regression, which is robust to outliers."""
    scores = read_scores(spark, data_dir, scores_table)
    fit = robust.huber_fit(scores)
    metrics = {"converged": fit.converged, "passes": fit.passes, "loss": fit.loss}
    record_metrics(Store(spark, output_dir), "robust_fit", metrics)
    return fit.model.complete_rows(scores).select(
        "hospital_id", TARGET, fit.model.prediction().alias(EXPECTED)
    )


def nonlinear_expected_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_table: str | None = None,
) -> DataFrame:
    """Predict overall scores with a polynomial model and record the test error of both it and the linear model."""
    scores = read_scores(spark, data_dir, scores_table)
    predictions = nonlinear.polynomial_predictions(
        scores, is_test=col("hospital_id") % 5 == 0
    )
    record_metrics(
        Store(spark, output_dir),
        "nonlinear_fit",
        nonlinear.held_out_errors(predictions).first().asDict(),
    )
    return predictions.select("hospital_id", "is_test", TARGET, EXPECTED)


def hospital_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    scores_table: str | None = None,
) -> DataFrame:
    """Cluster hospitals into peer groups by their ten scores and write each cluster's size and centroid."""
    segmentation = segments.segment_hospitals(
        read_scores(spark, data_dir, scores_table), k
    )
    store = Store(spark, output_dir)
    store.replace("reports/segments", segmentation.segments)
    record_metrics(
        store,
        "segment_search",
        {"passes": segmentation.passes, "settled_share": segmentation.settled_share},
    )
    return segmentation.hospitals.select("hospital_id", "segment", "distance")


def score_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_table: str | None = None,
) -> DataFrame:
    """Project hospital scores onto the first three principal components and write the loadings."""
    pca = components.principal_components(read_scores(spark, data_dir, scores_table))
    Store(spark, output_dir).replace("reports/component_loadings", pca.loadings)
    return pca.hospitals.select("hospital_id", "pc1", "pc2", "pc3")


def estimate_missing_scores(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Impute each missing score from the hospital's other scores."""
    return imputation.impute_missing_scores(read_scores(spark, data_dir, scores_table))


def estimate_missing_stars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    summary_codes: str = stars.SUMMARY_STAR_MEASURE,
) -> DataFrame:
    """Estimate each submission's summary star rating from its answers, holding out provider ids that end in 1."""
    store = Store(spark, output_dir)
    is_test = col("provider_id").endswith("1")
    estimates = stars.estimate_stars(
        read_raw(spark, data_dir), is_test, split_list(summary_codes)
    )
    estimates = store.replace("star_estimates", estimates)
    record_metrics(
        store, "star_estimates", stars.held_out_accuracy(estimates).first().asDict()
    )
    return estimates


def hospital_ranks(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Rank hospitals by unadjusted overall score, nationally and within their state."""
    return standing.rank_hospitals(read_scores(spark, data_dir, scores_table))


def standardized_scores(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Compute national and state z-scores for every score and flag outliers."""
    return standing.z_scores(read_scores(spark, data_dir, scores_table))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Estimate the box-plot quantiles of each score in each state."""
    return standing.quantiles_by_state(read_scores(spark, data_dir, scores_table))


def stratified_hospital_sample(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    seed: int = 0,
    scores_table: str | None = None,
) -> DataFrame:
    """Draw a reproducible, weighted sample of hospitals, stratified by state, for scatter plots."""
    hospitals = read_scores(spark, data_dir, scores_table).select(
        "hospital_id", "state", TARGET
    )
    return sampling.stratified_sample(hospitals, "state", "hospital_id", one_in, seed)


def bootstrap_state_intervals(
    spark: SparkSession, data_dir: str, scores_table: str | None = None
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each state's mean overall score."""
    return sampling.bootstrap_means(read_scores(spark, data_dir, scores_table))


def _fit_and_label(scores: DataFrame, features: str, target: str) -> DataFrame:
    return label_performance(
        scores, regression.LeastSquares.of(scores, split_list(features), target).model
    )
