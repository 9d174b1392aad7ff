"""Estimate summary star ratings for submissions that were too small to receive one.

A per-measure linear fit turns each answer percentage into a noisy estimate of the rating. A submission's estimates
are combined in a precision-weighted average, which a linear calibration maps to stars. The model is a table with one
row per measure and is applied with a join, so it supports any number of measures and tolerates missing ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
    zeroifnull,
)

from wardscore.functions.parsing import raw_date, raw_number
from wardscore.operators.joins import lookup
from wardscore.operators.partitions import repartition_by_key
from wardscore.schemas import ANSWER_PERCENT, STARS
from wardscore.sources.scratch import Scratch, materialize

SUMMARY_STAR_MEASURE = "PX_ALL_STAR"

_STAR_MIDPOINT = 3.0
# Ridge penalties added to the sums of squares to down-weight measures with few rated submissions.
_STAR_RIDGE, _PERCENT_RIDGE = 10.0, 25.0

_SUBMISSION_KEY = ["provider_id", "measure_end_date"]


def estimate_stars(
    raw_df: DataFrame,
    is_test: Column,
    summary_codes: Sequence[str] = (SUMMARY_STAR_MEASURE,),
) -> DataFrame:
    """Return ``estimated_stars`` and, if available, ``actual_stars`` for each submission with answer percentages.

    The model is trained only on rated submissions that do not match ``is_test``, a predicate on the provider ID.
    Answers are deduplicated by keeping the largest value between 0 and 100.
    """
    stars = raw_number(STARS)
    percent = raw_number(ANSWER_PERCENT)
    code = col("source_measure_id")
    value_cols = {
        "is_answer": percent.isNotNull(),
        "percent": when(percent.between(0, 100), percent),
        "actual_stars": when(code.isin(*summary_codes) & stars.between(1, 5), stars),
    }
    result_key = [*_SUBMISSION_KEY, "source_measure_id"]
    row_count = raw_df.count()
    typed_df = raw_df.withColumns(value_cols).select(
        "provider_id", raw_date("measure_end_date"), code, *value_cols
    )
    filtered_df = typed_df.filter(col("is_answer") | isnotnull("actual_stars")).dropna(
        subset=_SUBMISSION_KEY
    )
    deduped_df = (
        repartition_by_key(filtered_df, result_key, row_count)
        .groupBy(*result_key)
        .agg(*(F.max(c).alias(c) for c in value_cols))
    )
    rating = F.max("actual_stars").over(Window.partitionBy(*_SUBMISSION_KEY))
    with Scratch(raw_df.sparkSession) as scratch:
        results = scratch.materialize(
            repartition_by_key(deduped_df, _SUBMISSION_KEY, row_count).withColumn(
                "actual_stars", rating
            )
        )
        measure_params = scratch.materialize(_fit_measures(results.filter(~is_test)))
        joined_df = lookup(results, measure_params, ["source_measure_id"], "left")
        weighted_sum = zeroifnull(F.sum(col("offset") + col("gain") * col("percent")))
        submissions = joined_df.groupBy(*_SUBMISSION_KEY).agg(
            F.max("is_answer").alias("has_answers"),
            F.max("actual_stars").alias("actual_stars"),
            (weighted_sum / (1 + zeroifnull(F.sum("precision")))).alias("reading"),
        )
        submissions = materialize(
            submissions.filter("has_answers").withColumn("is_test", is_test)
        )

    estimate = F.round(_fit_calibration(submissions.filter(~col("is_test"))))
    estimated_stars = greatest(lit(1), least(estimate, lit(5))).cast("int")
    return submissions.select(
        *_SUBMISSION_KEY,
        "actual_stars",
        "is_test",
        estimated_stars.alias("estimated_stars")
    )


def held_out_accuracy(estimates: DataFrame) -> DataFrame:
    """Return a single row with the exact-match and within-one-star accuracy on the test submissions."""
    abs_error = F.abs(col("estimated_stars") - col("actual_stars"))
    return estimates.filter("is_test").agg(
        count(abs_error).alias("test_rows"),
        avg((abs_error == 0).cast("double")).alias("accuracy"),
        avg((abs_error <= 1).cast("double")).alias("within_one_star"),
    )


def _fit_measures(results: DataFrame) -> DataFrame:
    """Fit each measure so that ``offset + gain * percent`` equals precision * (implied stars - midpoint)."""
    rated_df = results.dropna(subset=["percent", "actual_stars"])
    percent = col("percent")
    centred_stars = col("actual_stars") - _STAR_MIDPOINT
    sxx = regr_sxx(percent, centred_stars)
    sxy = regr_sxy(percent, centred_stars)
    slope = sxy / (sxx + _STAR_RIDGE)
    residual_sum_squares = (
        regr_syy(percent, centred_stars) - 2 * slope * sxy + slope * slope * sxx
    )
    gain = slope * count("*") / (residual_sum_squares + _PERCENT_RIDGE)
    return rated_df.groupBy("source_measure_id").agg(
        (gain * (slope * avg(centred_stars) - avg(percent))).alias("offset"),
        gain.alias("gain"),
        (gain * slope).alias("precision"),
    )


def _fit_calibration(train_df: DataFrame) -> Column:
    """Regress stars on ``reading`` and return the prediction column, or the mean rating if ``reading`` is constant."""
    regr_cols = ("actual_stars", "reading")
    intercept = coalesce(
        regr_intercept(*regr_cols), avg("actual_stars"), lit(_STAR_MIDPOINT)
    )
    intercept, slope = train_df.agg(
        intercept, zeroifnull(regr_slope(*regr_cols))
    ).first()
    return intercept + slope * col("reading")
