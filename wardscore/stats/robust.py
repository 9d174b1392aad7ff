"""Huber regression with a fixed threshold in score points, which MLlib's scale-estimating version does not support."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from wardscore.schemas import FEATURES, TARGET
from wardscore.stats.moments import (
    ORIGIN,
    cross_products,
    design_terms,
    to_symmetric_matrix,
)
from wardscore.stats.performance import THRESHOLD
from wardscore.stats.regression import LeastSquares, LinearModel


@dataclass(frozen=True)
class HuberFit:
    model: LinearModel
    loss: float
    passes: int
    converged: bool


@dataclass(frozen=True, eq=False)
class _LossEvaluation:
    """A model's loss, negative gradient (``descent``) and curvature from inliers (``near``) and outliers (``far``)."""

    loss: float
    descent: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return np.linalg.lstsq(
            self.near + damping * self.far, self.descent, rcond=1e-13
        )[0]


def huber_fit(
    scores: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    threshold: float = THRESHOLD,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> HuberFit:
    """Minimize the total Huber loss over the complete rows, running one aggregation per iteration.

    Undamped steps are Newton steps and converge in a few iterations. Fully damped steps are iteratively reweighted
    least squares (IRLS) steps, which are slow but never increase the loss. Damping increases only after a rejected
    step. The fit has converged when an IRLS step would change the predictions by less than ``tolerance`` score points.
    """
    initial_fit = LeastSquares.of(scores, features, target)
    model = initial_fit.model
    complete_df = initial_fit.model.complete_rows(scores)
    current_eval = _evaluate_loss(model, complete_df, threshold)
    damping = 1e-3
    for iteration in range(1, max_passes + 1):
        if (
            current_eval.step(1.0) @ current_eval.descent
            <= initial_fit.count * tolerance**2
        ):
            return HuberFit(model, current_eval.loss, iteration, converged=True)
        trial_model = _apply_step(model, current_eval.step(damping))
        trial_eval = _evaluate_loss(trial_model, complete_df, threshold)
        if trial_eval.loss <= current_eval.loss * (1 + 1e-13) or damping == 1.0:
            model = trial_model
            current_eval = trial_eval
            damping = damping / 10
        else:
            damping = min(damping * 30, 1.0)
    return HuberFit(model, current_eval.loss, max_passes, converged=False)


def _evaluate_loss(
    model: LinearModel, df: DataFrame, threshold: float
) -> _LossEvaluation:
    terms = [*design_terms(model.features), "residual"]
    abs_residual = F.abs("residual")
    groups = (
        df.withColumn("residual", model.residual())
        .withColumn("weight", threshold / greatest(abs_residual, lit(threshold)))
        .groupBy((abs_residual > threshold).alias("is_far"))
        .agg(
            count("*").alias("rows"), cross_products(terms, "weight").alias("products")
        )
        .collect()
    )
    products = {
        group.is_far: to_symmetric_matrix(group.products, len(terms))
        for group in groups
    }
    inliers, outliers = (
        products.get(is_outlier, np.zeros((len(terms), len(terms))))
        for is_outlier in (False, True)
    )
    outlier_count = sum(group.rows for group in groups if group.is_far)
    loss = inliers[-1, -1] / 2 + outliers[-1, -1] - outlier_count * threshold**2 / 2
    return _LossEvaluation(
        float(loss),
        (inliers + outliers)[:-1, -1],
        inliers[:-1, :-1],
        outliers[:-1, :-1],
    )


def _apply_step(model: LinearModel, step: np.ndarray) -> LinearModel:
    """Return the model updated by ``step``, whose first entry is the change in the prediction at ``ORIGIN``."""
    intercept = model.intercept + step[0] - ORIGIN * step[1:].sum()
    return replace(
        model,
        intercept=float(intercept),
        coefficients=tuple((model.coefficients + step[1:]).tolist()),
    )
