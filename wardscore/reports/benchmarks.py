"""State, national and nearest-neighbour benchmarks for hospitals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wardscore.functions.parsing import raw_date, raw_number
from wardscore.operators.joins import lookup, aggregate_by_key
from wardscore.operators.nearest import find_nearest_neighbours
from wardscore.reports.dashboards import map_points
from wardscore.schemas import ANSWER_PERCENT, SURVEYS
from wardscore.sources.scratch import materialize
from wardscore.warehouse.star import Star, star_join


def benchmark_answers(raw: DataFrame) -> DataFrame:
    """Compare each provider's answer percentages with the survey-weighted state and national means.

    Duplicate answers resolve to the maximum percentage and the maximum survey count.
    """
    answer_key = ["source_measure_id", "measure_end_date"]
    percent = col(ANSWER_PERCENT)
    surveys = col(SURVEYS)
    numeric_columns = map(raw_number, (ANSWER_PERCENT, SURVEYS))
    parsed = raw.select(
        "provider_id",
        "state",
        "source_measure_id",
        raw_date("measure_end_date"),
        *numeric_columns
    )
    valid = parsed.filter(percent.between(0, 100) & (surveys > 0)).dropna(
        subset=["provider_id", *answer_key]
    )
    max_exprs = (F.max(name).alias(name) for name in (ANSWER_PERCENT, SURVEYS))
    answers = materialize(
        valid.groupBy("provider_id", "state", *answer_key).agg(*max_exprs)
    )

    sum_exprs = F.sum(percent * surveys).alias("total"), F.sum(surveys).alias("weight")
    state_totals = materialize(answers.groupBy("state", *answer_key).agg(*sum_exprs))
    national_means = aggregate_by_key(
        state_totals,
        answer_key,
        (F.sum("total") / F.sum("weight")).alias("national_percent"),
    )
    state_percent = (col("total") / col("weight")).alias("state_percent")
    benchmarks = lookup(
        state_totals.select("state", *answer_key, state_percent),
        national_means,
        answer_key,
    )
    with_benchmarks = lookup(
        answers, benchmarks, ["state", *answer_key], null_safe=["state"]
    )
    with_gaps = with_benchmarks.withColumn("state_gap", percent - col("state_percent"))
    return with_gaps.withColumnRenamed(SURVEYS, "completed_surveys")


def compare_with_neighbours(star: Star, k: int = 5) -> DataFrame:
    """Return each geocoded hospital's ``k`` nearest neighbours from other providers, with the star rating gap."""
    geocoded = map_points(star).filter(isnotnull("latitude")).drop("hospital_name")
    hospitals = materialize(star_join(star, geocoded, hospital=["provider_id"]))
    pairs = find_nearest_neighbours(hospitals, "hospital_id", "provider_id", k)
    ratings = hospitals.select("hospital_id", "avg_star_rating")
    with_ratings = lookup(
        lookup(pairs, ratings, ["hospital_id"]),
        ratings.toDF("neighbour_id", "theirs"),
        ["neighbour_id"],
    )
    return with_ratings.select(
        *pairs.columns, (col("avg_star_rating") - col("theirs")).alias("star_gap")
    )
