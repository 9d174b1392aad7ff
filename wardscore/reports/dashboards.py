"""Dashboard tables: a denormalized extract, drill-downs, trends and map points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    lag,
    when,
)

from wardscore.functions.parsing import coordinates, raw_date, raw_number
from wardscore.functions.topics import equals_ignoring_case, is_topic, topics_of
from wardscore.operators.joins import lookup
from wardscore.schemas import LINEAR_MEAN, NUMBER_TYPES, PERIOD, STARS, SURVEYS, TARGET
from wardscore.warehouse.dimensions import GEOGRAPHY_KEY
from wardscore.warehouse.star import Star, star_join


def denormalize_fact(star: Star) -> DataFrame:
    """Join attributes from all four dimensions onto the fact table, dropping rows with an unmatched foreign key."""
    # Join the long measure and survey strings last, to keep them out of any shuffle for the two large dimensions.
    attributes = {
        "hospital": ["provider_id", "hospital_name"],
        "geography": GEOGRAPHY_KEY,
        "measure": ["source_measure_id", *PERIOD],
        "survey": ["survey_question", "answer_description"],
    }
    attribute_columns = [name for names in attributes.values() for name in names]
    return star_join(star, star.fact, **attributes).select(
        "hospital_id", *attribute_columns, *NUMBER_TYPES
    )


def city_star_rating(star: Star, city: str) -> DataFrame:
    """Return a city's mean star rating by completed survey count. The city match is case-insensitive."""
    geography_ids = star.geography.filter(
        equals_ignoring_case(col("city"), city)
    ).select("country_id")
    return (
        lookup(star.fact, geography_ids, ["country_id"])
        .groupBy(SURVEYS)
        .agg(avg(STARS).alias("avg_star_rating"))
    )


def geography_rollup(star: Star, score: str = TARGET) -> DataFrame:
    """Roll up a topic's survey-weighted score and hospital count at the ZIP code, city, state and national levels."""
    value = col(LINEAR_MEAN)
    surveys = col(SURVEYS)
    survey_ids = star.survey.filter(is_topic(col("survey_question"), score)).select(
        "survey_id"
    )
    hospital_totals = (
        lookup(star.fact.filter((value > 0) & (surveys > 0)), survey_ids, ["survey_id"])
        .groupBy("country_id", "hospital_id")
        .agg(F.sum(value * surveys).alias("total"), F.sum(surveys).alias("weight"))
    )
    grain = (
        when(grouping("state") == 1, "nation")
        .when(grouping("city") == 1, "state")
        .when(grouping("zip_code") == 1, "city")
        .otherwise("zip")
    )
    rollup = star_join(star, hospital_totals, geography=GEOGRAPHY_KEY).rollup(
        *GEOGRAPHY_KEY
    )
    return rollup.agg(
        grain.alias("grain"),
        count_distinct("hospital_id").alias("hospitals"),
        (F.sum("total") / F.sum("weight")).alias(score),
    ).select("grain", *GEOGRAPHY_KEY, "hospitals", score)


def period_scores(raw: DataFrame) -> DataFrame:
    """Compute the ``mean_value`` of positive raw scores per provider, topic and period start."""
    parsed = raw.select(
        "provider_id",
        "survey_question",
        raw_date("measure_start_date"),
        raw_number(LINEAR_MEAN),
    )
    return (
        parsed.filter(
            (col(LINEAR_MEAN) > 0)
            & isnotnull("provider_id")
            & isnotnull("measure_start_date")
        )
        .withColumn("score", explode(topics_of(col("survey_question"))))
        .groupBy("provider_id", "score", "measure_start_date")
        .agg(avg(LINEAR_MEAN).alias("mean_value"))
    )


def score_changes(raw: DataFrame) -> DataFrame:
    """Return ``period_scores`` with the change since the previous available period for each provider and topic."""
    window = Window.partitionBy("provider_id", "score").orderBy("measure_start_date")
    previous_value = lag("mean_value").over(window)
    return period_scores(raw).withColumns(
        {
            "previous_start_date": lag("measure_start_date").over(window),
            "previous_value": previous_value,
            "value_change": col("mean_value") - previous_value,
        }
    )


def map_points(star: Star) -> DataFrame:
    """Return every stored hospital with its coordinates, where valid, and the mean of its valid star ratings."""
    valid_ratings = star.fact.filter(col(STARS).between(1, 5))
    avg_ratings = valid_ratings.groupBy("hospital_id").agg(
        avg(STARS).alias("avg_star_rating")
    )
    points = star.hospital.select(
        "hospital_id", "hospital_name", coordinates(col("location")).alias("point")
    )
    with_ratings = lookup(points, avg_ratings, ["hospital_id"], "left")
    return with_ratings.select(
        "hospital_id", "hospital_name", "point.*", "avg_star_rating"
    )
