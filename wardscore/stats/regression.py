"""Ordinary least squares with an intercept, fitted with one distributed aggregation and a small linear solve."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    forall,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardscore.schemas import DOUBLE, FEATURES, INT, TARGET, TEXT, schema_of
from wardscore.sources.store import Store
from wardscore.sources.tables import create_local_dataframe
from wardscore.stats.moments import (
    ORIGIN,
    Moments,
    linear_combination,
    moment_aggregates,
    to_symmetric_matrix,
)

INTERCEPT = "intercept"

# Features are treated as collinear along any direction with less than this fraction of their variance.
DEPENDENCE_TOLERANCE = 1e-11

_MODEL_SCHEMA = schema_of(position=INT, term=TEXT, coefficient=DOUBLE, target=TEXT)


class NoCompleteRowsError(ValueError):
    """Raised when no row has values for the target and every feature."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the target, with the intercept and coefficients in the original (unscaled) units."""

    target: str
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def terms(self) -> dict[str, float]:
        """Coefficients keyed by term name, including the intercept."""
        return {
            INTERCEPT: self.intercept,
            **dict(zip(self.features, self.coefficients, strict=True)),
        }

    def prediction(self) -> Column:
        return linear_combination(self.features, self.coefficients, self.intercept)

    def residual(self) -> Column:
        return col(self.target) - self.prediction()

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Drop rows that are missing the target or any feature."""
        return df.dropna(subset=[*self.features, self.target])

    def save(self, store: Store, name: str) -> None:
        """Save the model as a table with one row per term."""
        rows = [
            (position, *term, self.target)
            for position, term in enumerate(self.terms.items())
        ]
        store.replace(name, create_local_dataframe(store.spark, rows, _MODEL_SCHEMA))

    @classmethod
    def load(cls, store: Store, name: str) -> "LinearModel":
        _, terms, values, targets = zip(
            *sorted(store.scan(name, _MODEL_SCHEMA).collect()), strict=True
        )
        return cls(targets[0], terms[1:], values[0], values[1:])


class LeastSquares:
    """A least-squares fit from precomputed moments. The effect of collinear features is split between them."""

    def __init__(
        self, moments: Moments, features: Sequence[str] = FEATURES, target: str = TARGET
    ):
        x = [moments.columns.index(name) for name in features]
        y = moments.columns.index(target)
        scatter = moments.scatter
        self.count = moments.count
        self.feature_means = moments.means[x]
        self.whitening = _whitening_matrix(scatter[np.ix_(x, x)])

        whitened_slopes = self.whitening.T @ scatter[x, y]
        slopes = self.whitening @ whitened_slopes
        intercept = moments.means[y] - slopes @ self.feature_means
        self.model = LinearModel(
            target, tuple(features), float(intercept), tuple(slopes.tolist())
        )
        self.total_squares = float(scatter[y, y])
        self.residual_squares = max(
            self.total_squares - float(whitened_slopes @ whitened_slopes), 0.0
        )

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
    ) -> "LeastSquares":
        """Fit a model to the complete rows of ``df``."""
        return cls(Moments.of(df, [*features, target]), features, target)

    @property
    def r_squared(self) -> float | None:
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares > 0
            else None
        )

    @property
    def residual_variance(self) -> float | None:
        degrees_of_freedom = self.count - len(self.model.features) - 1
        return (
            self.residual_squares / degrees_of_freedom
            if degrees_of_freedom > 0
            else None
        )

    @property
    def standard_errors(self) -> list[float | None]:
        """Classical standard errors, intercept first. All ``None`` if the fit is rank-deficient or saturated."""
        num_features, rank = self.whitening.shape
        if self.residual_variance is None or rank < num_features:
            return [None] * (num_features + 1)
        intercept_factor = (
            1 / self.count + np.square(self.feature_means @ self.whitening).sum()
        )
        return np.sqrt(
            self.residual_variance
            * np.append(intercept_factor, np.square(self.whitening).sum(axis=1))
        ).tolist()


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    """Return W, with one column per independent direction, such that ``W @ W.T`` inverts the scatter matrix."""
    norms = np.sqrt(np.diag(scatter).clip(0))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter * np.outer(scale, scale))
    is_independent = eigenvalues > DEPENDENCE_TOLERANCE
    return (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )


def ols_fit(
    df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> LinearModel:
    """Fit an OLS model to the complete rows. Raises ``NoCompleteRowsError`` if there are none."""
    fit = LeastSquares.of(df, features, target)
    if fit.count == 0:
        raise NoCompleteRowsError(
            f"No row has all of {', '.join([*features, target])}, so no model can be fitted"
        )
    return fit.model


def ols_by_group(
    df: DataFrame,
    by: str,
    min_rows: int,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Fit a separate OLS model for each group with at least ``min_rows`` complete rows.

    Each group is aggregated to one row and its normal equations are solved within that row, so there is no limit
    on group size or count. The ``intercept``, ``coefficients`` and ``r_squared`` values are null for groups with
    collinear features.
    """
    columns = [*features, target]
    target_idx = len(features)
    groups = (
        df.dropna(subset=columns)
        .groupBy(by)
        .agg(F.count("*").alias("rows"), *moment_aggregates(columns))
    )

    flat_indices = to_symmetric_matrix(
        range((target_idx + 2) * (target_idx + 3) // 2), target_idx + 2
    ).astype(int)
    products, count = col("products"), col("rows")
    scatter = transform(
        lit(flat_indices[1:, 1:].tolist()),
        lambda row, i: transform(
            row,
            lambda idx, j: products[idx] - products[i + 1] * products[j + 1] / count,
        ),
    )
    all_vary = forall(
        zip_with("lows", "highs", lambda low, high: low < high), lambda varies: varies
    )
    scatter_df = groups.filter(count >= min_rows).withColumn(
        "scatter", when(all_vary, scatter)
    )
    solved_df = scatter_df.withColumn(
        "reduced",
        aggregate(sequence(lit(0), lit(target_idx - 1)), "scatter", _gauss_jordan_step),
    )

    reduced = col("reduced")
    slopes = [reduced[i][target_idx] for i in range(target_idx)]
    means = [ORIGIN + products[i + 1] / count for i in range(target_idx + 1)]
    return solved_df.select(
        by,
        "rows",
        (
            means[target_idx]
            - sum(
                slope * mean
                for slope, mean in zip(slopes, means[:target_idx], strict=True)
            )
        ).alias(INTERCEPT),
        array(*slopes).alias("coefficients"),
        (
            1
            - try_divide(
                reduced[target_idx][target_idx], col("scatter")[target_idx][target_idx]
            )
        ).alias("r_squared"),
    )


def _gauss_jordan_step(matrix: Column, k: Column) -> Column:
    """Apply one Gauss-Jordan step to an array of rows. Return null if feature ``k`` is collinear with earlier ones."""
    pivot_row = matrix[k]
    pivot = pivot_row[k]

    def reduce_row(row: Column, i: Column) -> Column:
        scaled = transform(row, lambda value: value / pivot)
        eliminated = zip_with(
            row,
            pivot_row,
            lambda value, pivot_row_value: value - row[k] * pivot_row_value / pivot,
        )
        return when(i == k, scaled).otherwise(eliminated)

    return when(
        pivot > F.abs(col("scatter")[k][k]) * DEPENDENCE_TOLERANCE,
        transform(matrix, reduce_row),
    )
