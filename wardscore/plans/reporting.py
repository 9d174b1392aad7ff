"""Jobs that build reports and dashboard exports from the star schema."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.reports import benchmarks, dashboards, response_rates, scorecards
from wardscore.reports.scorecards import ThresholdBasis
from wardscore.sources.store import Store
from wardscore.sources.tables import SCORECARD_TABLE, read_raw
from wardscore.warehouse.cleaning import MIN_SURVEYS
from wardscore.warehouse.star import read_star


def top_states(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` states by mean response rate."""
    return response_rates.top_states(
        response_rates.state_response_rates(read_star(spark, data_dir)), k
    )


def top_states_with_overall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Export the top ``k`` states by mean response rate, followed by the average of all states."""
    rates = response_rates.state_response_rates(read_star(spark, data_dir))
    return Store(spark, output_dir).publish(
        "top_states", response_rates.top_states_with_summary(rates, k)
    )


def top_states_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Export the top ``k`` states by survey-weighted response rate, followed by the average of all states."""
    rates = response_rates.state_response_rates(
        read_star(spark, data_dir), weighted=True
    )
    return Store(spark, output_dir).publish(
        "top_states_weighted", response_rates.top_states_with_summary(rates, k)
    )


def state_scorecard(
    spark: SparkSession,
    data_dir: str,
    min_surveys: int = MIN_SURVEYS,
    threshold_basis: ThresholdBasis = "rows",
) -> DataFrame:
    """Compute mean scores in six topics for each state that meets the survey threshold."""
    return scorecards.state_scorecard(
        read_star(spark, data_dir), False, min_surveys, threshold_basis
    )


def state_scorecard_weighted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_surveys: int = MIN_SURVEYS,
    threshold_basis: ThresholdBasis = "rows",
) -> DataFrame:
    """Export six topic scores, weighted by completed surveys, for each state that meets the survey threshold."""
    scorecard = scorecards.state_scorecard(
        read_star(spark, data_dir), True, min_surveys, threshold_basis
    )
    return Store(spark, output_dir).publish("state_scorecard_weighted", scorecard)


def export_hospital_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_surveys: int = MIN_SURVEYS,
    threshold_basis: ThresholdBasis = "rows",
) -> DataFrame:
    """Export each hospital's ten topic scores, in the schema that the statistics jobs expect."""
    scorecard = scorecards.hospital_scorecard(
        read_star(spark, data_dir), min_surveys, threshold_basis
    )
    return Store(spark, output_dir).publish(SCORECARD_TABLE, scorecard)


def reliable_hospital_scorecard(
    spark: SparkSession, data_dir: str, min_surveys: int = MIN_SURVEYS
) -> DataFrame:
    """Compute the ten topic scores for hospitals that meet the survey threshold, counting each period once."""
    return scorecards.hospital_scorecard(
        read_star(spark, data_dir), min_surveys, threshold_basis="hospital"
    )


def export_question_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_surveys: int = MIN_SURVEYS,
    threshold_basis: ThresholdBasis = "rows",
) -> DataFrame:
    """Export the mean score by hospital, ZIP code and linear mean question, for use in maps."""
    scores = scorecards.hospital_question_scores(
        read_star(spark, data_dir), min_surveys, threshold_basis
    )
    return Store(spark, output_dir).publish("question_scores", scores)


def export_fact_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full fact table as CSV, and return the data as read back from the export."""
    return Store(spark, output_dir).export_csv(
        "fact_survey", read_star(spark, data_dir).fact
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the fact table to all its dimensions and write the denormalized result."""
    return Store(spark, output_dir).replace(
        "dashboard_extract", dashboards.denormalize_fact(read_star(spark, data_dir))
    )


def city_star_rating(
    spark: SparkSession, data_dir: str, city: str = "velmorra"
) -> DataFrame:
    """Compute a city's mean star rating, grouped by completed survey count."""
    return dashboards.city_star_rating(read_star(spark, data_dir), city)


def geography_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the survey-weighted overall score at the national, state, city and ZIP code levels."""
    return dashboards.geography_rollup(read_star(spark, data_dir))


def score_change_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period change in each provider's topic scores."""
    return dashboards.score_changes(read_raw(spark, data_dir))


def hospital_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map location and mean star rating of every hospital in the dimension."""
    return dashboards.map_points(read_star(spark, data_dir))


def answer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's answer percentages with the survey-weighted state and national averages."""
    return benchmarks.benchmark_answers(read_raw(spark, data_dir))


def nearest_hospitals(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each hospital's ``k`` nearest neighbours among other providers, and compare their star ratings."""
    return benchmarks.compare_with_neighbours(read_star(spark, data_dir), k)
