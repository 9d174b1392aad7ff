"""Compare each hospital's overall score with the expected score predicted from its other scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from wardscore.operators.ordering import get_top_rows
from wardscore.schemas import FEATURES, TARGET
from wardscore.sources.scratch import materialize
from wardscore.stats.regression import LeastSquares, LinearModel

EXPECTED = "expected_overall_score"
RESIDUAL = "performance_diff"
LABEL = "performance_label"

# Performance labels. OVER and UNDER apply when the absolute residual exceeds THRESHOLD score points.
OVER = "Overperforming"
UNDER = "Underperforming"
AS_EXPECTED = "As Expected"
THRESHOLD = 2.0

# Prevents floating-point error in the fit from pushing a residual that equals the threshold over it.
_ROUNDING_TOLERANCE = 1e-10


def performance_label(residual: Column, threshold: float = THRESHOLD) -> Column:
    """Map a residual (actual minus expected score) to a performance label."""
    limit = threshold + _ROUNDING_TOLERANCE
    return (
        when(residual > limit, OVER)
        .when(residual < -limit, UNDER)
        .otherwise(AS_EXPECTED)
    )


def label_performance(
    scores: DataFrame, model: LinearModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the complete rows with their expected score, residual and performance label.

    If ``model`` is omitted, a least-squares model is fitted to the same rows.
    """
    model = model or LeastSquares.of(scores).model
    return (
        model.complete_rows(scores)
        .withColumn(EXPECTED, model.prediction())
        .withColumn(RESIDUAL, col(model.target) - col(EXPECTED))
        .withColumn(LABEL, performance_label(col(RESIDUAL), threshold))
    )


def extreme_performers(labelled_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` hospitals by residual, with ``side`` set to ``over`` or ``under``."""
    top_df, bottom_df = (
        get_top_rows(labelled_df, k, direction(RESIDUAL), asc("hospital_id")).select(
            lit(side).alias("side"), "*"
        )
        for side, direction in (("over", desc), ("under", asc))
    )
    return top_df.unionByName(bottom_df)


def largest_residuals(
    labelled_df: DataFrame, k: int = 20, target: str = TARGET
) -> DataFrame:
    """Return the top ``k`` hospitals by signed residual, with columns renamed to standard regression terms."""
    residuals = labelled_df.select(
        "hospital_id",
        target,
        col(EXPECTED).alias("predicted_score"),
        col(RESIDUAL).alias("residual"),
        col(LABEL).alias("performance"),
    )
    return get_top_rows(residuals, k, desc("residual"), asc("hospital_id"))


def label_counts(labelled_df: DataFrame, by: str) -> DataFrame:
    """Return each group's hospital count per label and its mean residual."""
    return labelled_df.groupBy(by).agg(
        count("*").alias("hospitals"),
        count_if(col(LABEL) == OVER).alias("overperforming"),
        count_if(col(LABEL) == UNDER).alias("underperforming"),
        count_if(col(LABEL) == AS_EXPECTED).alias("as_expected"),
        avg(RESIDUAL).alias("mean_diff"),
    )


def summarize_label_history(
    period_scores: DataFrame, min_periods: int = 2
) -> DataFrame:
    """Count each provider's labels across periods, using one model pooled over all providers and periods.

    A single period's label is often noise. ``is_persistent`` flags providers that have at least ``min_periods``
    periods and either overperformed in all of them or underperformed in all of them.
    """
    scores = (
        F.max(when(col("score") == name, col("mean_value"))).alias(name)
        for name in (*FEATURES, TARGET)
    )
    submissions = materialize(
        period_scores.groupBy("provider_id", "measure_start_date").agg(*scores)
    )
    counts_df = label_counts(
        label_performance(submissions), "provider_id"
    ).withColumnRenamed("hospitals", "periods")
    is_consistent = greatest("overperforming", "underperforming") == col("periods")
    return counts_df.withColumn(
        "is_persistent", (col("periods") >= min_periods) & is_consistent
    )
