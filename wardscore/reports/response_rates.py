"""Survey response rates and rankings by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    least,
    lit,
    when,
)

from wardscore.functions.exact import rounded_mean, rounded_weighted_mean
from wardscore.operators.ordering import get_top_rows
from wardscore.schemas import RATE, SURVEYS
from wardscore.warehouse.star import Star, star_join

MEAN_RATE = "avg_survey_response_rate"
SUMMARY_LABEL = "All States Average"


def state_response_rates(star: Star, weighted: bool = False) -> DataFrame:
    """Compute each state's mean response rate to two decimal places, optionally weighted by completed surveys."""
    weight = col(SURVEYS) if weighted else lit(1)
    non_null = star.fact.filter(isnotnull(RATE) & weight.isNotNull())
    # A submission repeats its rate on every row, so pre-aggregate to shrink the join and the decimal arithmetic.
    rates = non_null.groupBy("country_id", RATE).agg(F.sum(weight).alias("weight"))
    by_state = star_join(star, rates, geography=["state"]).groupBy("state")
    return by_state.agg(
        rounded_weighted_mean(col(RATE), col("weight")).alias(MEAN_RATE)
    )


def state_coverage(star: Star) -> DataFrame:
    """Per state, count all fact rows and those with a rate and survey count, and compute the weighted mean rate."""
    rates = star.fact.groupBy("country_id", RATE).agg(
        count("*").alias("rows"),
        count(SURVEYS).alias("counted_rows"),
        F.sum(SURVEYS).alias("weight"),
    )
    by_state = star_join(star, rates, geography=["state"]).groupBy("state")
    return by_state.agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(when(isnotnull(RATE), col("counted_rows")).otherwise(0)).alias(
            "rated_rows"
        ),
        rounded_weighted_mean(col(RATE), col("weight")).alias(MEAN_RATE),
    )


def top_states(rates: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` rows of ``state_response_rates`` by rate, breaking ties alphabetically by state."""
    return get_top_rows(rates, k, desc_nulls_last(MEAN_RATE), asc_nulls_first("state"))


def top_states_with_summary(
    rates: DataFrame, k: int = 3, label: str = SUMMARY_LABEL
) -> DataFrame:
    """Return the top ``k`` states followed by a summary row with the unweighted mean of all states' rounded rates."""
    summary = rates.agg(
        (least(count("*"), lit(k)) + 1).cast("int").alias("row_no"),
        lit(label).alias("state"),
        rounded_mean(col(MEAN_RATE)).alias(MEAN_RATE),
    )
    return top_states(rates, k).unionByName(summary).orderBy("row_no").limit(k + 1)
