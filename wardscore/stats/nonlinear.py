"""Polynomial regression of the overall score, with interaction terms, used to benchmark the linear model."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, tanh

from wardscore.schemas import FEATURES, TARGET
from wardscore.stats.moments import Moments
from wardscore.stats.performance import EXPECTED
from wardscore.stats.regression import LeastSquares

LINEAR_EXPECTED = "linear_expected_score"

# Features are soft-clipped at roughly this many standard deviations before polynomial expansion.
_FEATURE_CLIP_LIMIT = 4.0


def polynomial_predictions(
    scores: DataFrame,
    is_test: Column,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    degree: int = 3,
    prior_rows: float = 50.0,
) -> DataFrame:
    """Return the complete rows with ``is_test`` and linear and polynomial predictions, trained on the non-test rows.

    The polynomial is fitted to the linear model's residuals and regularized as if ``prior_rows`` rows had shown
    no curvature, so it falls back to the linear model on small datasets. Its inputs are bounded to prevent
    extreme predictions for outliers. Both models are solved in closed form.
    """
    df = scores.dropna(subset=[*features, target]).withColumn("is_test", is_test)
    moments = Moments.of(df.filter(~col("is_test")), [*features, target])
    df = df.withColumn(
        LINEAR_EXPECTED, LeastSquares(moments, features, target).model.prediction()
    )
    if moments.count < 2:
        return df.withColumn(EXPECTED, col(LINEAR_EXPECTED))

    stddevs = np.sqrt(np.diag(moments.scatter) / moments.count)
    bounded_features = {
        f"bounded_{name}": tanh(
            (col(name) - float(moments.means[i]))
            / float(_FEATURE_CLIP_LIMIT * stddevs[i] or 1.0)
        )
        for i, name in enumerate(features)
    }
    input_df = df.withColumns(
        {**bounded_features, "label": col(target) - col(LINEAR_EXPECTED)}
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(bounded_features), outputCol="bounded"),
            PolynomialExpansion(
                degree=degree, inputCol="bounded", outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=prior_rows / moments.count),
        ]
    ).fit(input_df.filter(~col("is_test")))
    return model.transform(input_df).select(
        *df.columns, (col(LINEAR_EXPECTED) + col("prediction")).alias(EXPECTED)
    )


def held_out_errors(predictions: DataFrame, target: str = TARGET) -> DataFrame:
    """Return a single row with each model's RMSE on the test rows from ``polynomial_predictions``."""
    linear, nonlinear = (
        sqrt(avg((col(target) - col(name)) ** 2))
        for name in (LINEAR_EXPECTED, EXPECTED)
    )
    return predictions.filter("is_test").agg(
        count("*").alias("test_rows"),
        linear.alias("linear_rmse"),
        nonlinear.alias("nonlinear_rmse"),
    )
