"""Impute a row's missing values from its observed values.

The columns are modelled as multivariate normal. For each missingness pattern this is equivalent to a ridge regression
of the missing columns on the observed ones, and all of these regressions are derived from one covariance matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    pandas_udf,
    size,
    struct,
    when,
)

from wardscore.schemas import DOUBLE, SCORES, schema_of
from wardscore.stats.batches import sum_over_batches


@dataclass(frozen=True, eq=False)
class JointNormal:
    columns: tuple[str, ...]
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], default: float, ridge: float = 0.05
    ) -> "JointNormal":
        """Estimate the means and covariances from pairwise-complete observations in a single pass.

        The mean of a column with no observed values falls back to ``default``.
        """

        def compute_pairwise_sums(values: np.ndarray) -> np.ndarray:
            observed = 1.0 - np.isnan(values)
            offsets = np.nan_to_num(values - default)
            return np.stack(
                [observed.T @ observed, offsets.T @ observed, offsets.T @ offsets]
            )

        counts, sums, products = sum_over_batches(
            df.select(*columns), compute_pairwise_sums
        )
        counts = counts.clip(1)
        pair_means = sums / counts
        # A pairwise covariance matrix may not be positive semidefinite, so clip negative eigenvalues to zero.
        eigenvalues, eigenvectors = np.linalg.eigh(
            products / counts - pair_means * pair_means.T
        )
        covariance = (eigenvectors * eigenvalues.clip(0)) @ eigenvectors.T
        covariance += np.diag(ridge * np.diag(covariance) + 1e-6)
        return cls(tuple(columns), default + np.diag(pair_means), covariance)

    def filled(self, masked: Sequence[str] = ()) -> Column:
        """Return a struct of the columns with missing values imputed, treating ``masked`` columns as missing."""
        means, covariance = self.means, self.covariance

        @pandas_udf(schema_of(**dict.fromkeys(self.columns, DOUBLE)))
        def impute(batch: pd.DataFrame) -> pd.DataFrame:
            offsets = batch.to_numpy(float) - means
            null_mask = batch.isna()
            for row_indices in null_mask.groupby(
                list(null_mask.columns)
            ).indices.values():
                missing = np.isnan(offsets[row_indices[0]])
                slopes = np.linalg.solve(
                    covariance[np.ix_(~missing, ~missing)],
                    covariance[np.ix_(~missing, missing)],
                )
                offsets[np.ix_(row_indices, missing)] = (
                    offsets[np.ix_(row_indices, ~missing)] @ slopes
                )
            return pd.DataFrame(offsets + means, columns=batch.columns)

        null_lit = lit(None).cast(DOUBLE)
        return impute(
            struct(
                *(
                    (null_lit if name in masked else col(name)).alias(name)
                    for name in self.columns
                )
            )
        )


def impute_missing_scores(
    scores: DataFrame,
    id_columns: Sequence[str] = ("hospital_id",),
    columns: Sequence[str] = SCORES,
) -> DataFrame:
    """Return one row per missing score with ``id_columns``, the ``score`` name and an ``estimate`` clipped to 0-100."""
    model = JointNormal.fit(scores, columns, default=50.0)
    missing = array_compact(
        array(*(when(isnull(name) | isnan(name), i) for i, name in enumerate(columns)))
    )
    incomplete = (
        scores.withColumn("absent", missing)
        .where(size("absent") > 0)
        .withColumn("filled", model.filled())
    )
    estimate = array(*(f"filled.{name}" for name in columns))[col("position")]
    return incomplete.withColumn("position", explode("absent")).select(
        *id_columns,
        lit(list(columns))[col("position")].alias("score"),
        greatest(lit(0.0), least(estimate, lit(100.0))).alias("estimate"),
    )
