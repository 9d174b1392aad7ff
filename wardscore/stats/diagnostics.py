"""Diagnostics for the expected-score regression."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, sqrt, try_divide, when

from wardscore.schemas import DOUBLE, FEATURES, INT, LONG, TARGET, TEXT, schema_of
from wardscore.sources.tables import create_local_dataframe
from wardscore.stats.moments import Moments, linear_combination, moment_aggregates
from wardscore.stats.regression import LeastSquares

# Fits whose R-squared values differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-12


def coefficient_table(
    scores: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> DataFrame:
    """Return each term's coefficient and standard error, with the fit's row count and R-squared."""
    fit = LeastSquares.of(scores, features, target)
    terms = zip(fit.model.terms.items(), fit.standard_errors, strict=True)
    return create_local_dataframe(
        scores.sparkSession,
        [
            (term, value if fit.count else None, error, fit.count, fit.r_squared)
            for (term, value), error in terms
        ],
        schema_of(
            term=TEXT,
            coefficient=DOUBLE,
            std_error=DOUBLE,
            hospitals=LONG,
            r_squared=DOUBLE,
        ),
    )


def compute_influence(
    scores: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> DataFrame:
    """Return the complete rows with ``leverage`` and ``cooks_distance`` columns added.

    Leverage is a row's squared whitened distance from the feature means plus 1/n, which avoids building the hat matrix.
    """
    fit = LeastSquares.of(scores, features, target)
    whitened = (
        linear_combination(features, axis, -axis @ fit.feature_means)
        for axis in fit.whitening.T
    )
    leverage_df = fit.model.complete_rows(scores).withColumn(
        "leverage",
        sum((distance * distance for distance in whitened), lit(1 / max(fit.count, 1))),
    )
    leverage = col("leverage")
    divisor = (
        (len(features) + 1)
        * lit(fit.residual_variance).cast(DOUBLE)
        * (1 - leverage) ** 2
    )
    return leverage_df.withColumn(
        "cooks_distance", try_divide(fit.model.residual() ** 2 * leverage, divisor)
    )


def cross_validate(
    scores: DataFrame,
    num_folds: int = 5,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Run k-fold cross-validation and return per-fold RMSE and MAE, in two passes for any number of folds."""
    columns = [*features, target]
    folds_df = scores.dropna(subset=columns).withColumn(
        "fold", pmod("hospital_id", lit(num_folds)).cast(INT)
    )
    fold_stats = folds_df.groupBy("fold").agg(*moment_aggregates(columns)).collect()
    fold_moments = {row.fold: Moments.from_row(row, columns) for row in fold_stats}

    error = lit(None).cast(DOUBLE)
    for fold in fold_moments:
        if train_moments := [
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        ]:
            model = LeastSquares(reduce(add, train_moments), features, target).model
            error = when(col("fold") == fold, model.residual()).otherwise(error)

    return (
        folds_df.withColumn("error", error)
        .groupBy("fold")
        .agg(
            (
                sum(moments.count for moments in fold_moments.values()) - count("*")
            ).alias("train_rows"),
            count("*").alias("test_rows"),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
            avg(F.abs("error")).alias("mae"),
        )
    )


def forward_selection(
    scores: DataFrame, candidates: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Rank candidate features by greedy forward selection, reporting the R-squared at each step.

    All candidate fits reuse one set of moments, so the data is scanned once. The result is empty if the
    target is constant or there are too few rows to compare the largest models.
    """
    moments = Moments.of(scores, [*candidates, target])
    remaining = (
        sorted(candidates)
        if moments.count > len(candidates) + 1 and moments.varies[-1]
        else []
    )
    selected, steps, r_squared = [], [], 0.0
    while remaining:
        trial_r2 = {
            name: LeastSquares(moments, [*selected, name], target).r_squared
            for name in remaining
        }
        best = next(
            name
            for name in remaining
            if trial_r2[name] >= max(trial_r2.values()) - _TIE_TOLERANCE
        )
        remaining.remove(best)
        selected.append(best)
        r_squared = max(r_squared, trial_r2[best])
        steps.append((len(selected), best, r_squared))
    return create_local_dataframe(
        scores.sparkSession, steps, schema_of(step=INT, feature=TEXT, r_squared=DOUBLE)
    )
