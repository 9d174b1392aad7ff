"""Read-only jobs that profile and reconcile the raw table and the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, isnotnull, isnull, lit

from wardscore.functions.parsing import is_available, raw_number, to_number
from wardscore.functions.topics import contains_any
from wardscore.operators import joins, profiles
from wardscore.operators.columns import split_list
from wardscore.operators.ordering import add_surrogate_key
from wardscore.quality import changes, grain, keys, sizing, values
from wardscore.schemas import (
    BACKFILLED_RATE,
    FACT_IDS,
    NUMBER_TYPES,
    RATE,
    STAR_FOOTNOTE,
    STARS,
    SURVEYS,
)
from wardscore.sources.deliveries import validate_archive, get_valid_records
from wardscore.sources.tables import read_csv_lines, read_raw
from wardscore.warehouse import backfills
from wardscore.warehouse.star import read_star


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids, duplicate dimension members, null ids and orphan rows in the star schema."""
    return keys.check_key_integrity(read_star(spark, data_dir))


def providers_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw provider ids that have no matching fact row."""
    star = read_star(spark, data_dir)
    hospitals_with_facts = joins.semi_join(star.hospital, star.fact, ["hospital_id"])
    return joins.find_unmatched_keys(
        read_raw(spark, data_dir), hospitals_with_facts, ["provider_id"]
    )


def matched_fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose provider id matches the raw table when compared numerically."""
    star = read_star(spark, data_dir)
    numeric_id = backfills.same_number(col("provider_id")).alias("number")
    raw_providers = (
        read_raw(spark, data_dir).select("provider_id").distinct().select(numeric_id)
    )
    hospitals = joins.semi_join(
        star.hospital.select("hospital_id", numeric_id), raw_providers, ["number"]
    )
    return joins.count_matched_rows(star.fact, hospitals, ["hospital_id"])


def provider_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw string representations of each numeric provider id, sorted by id."""
    numeric_id = backfills.same_number(col("provider_id")).alias("provider_number")
    provider_ids = read_raw(spark, data_dir).select("provider_id").distinct()
    return (
        provider_ids.groupBy(numeric_id)
        .agg(count("provider_id").alias("spellings"))
        .orderBy("provider_number")
    )


def facts_awaiting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows with a null backfilled rate. The result is empty if the raw table has no available rates."""
    missing_rates = (
        read_star(spark, data_dir)
        .fact.filter(isnull(BACKFILLED_RATE))
        .select(*FACT_IDS)
    )
    return joins.keep_if_nonempty(
        missing_rates, read_raw(spark, data_dir).filter(is_available(col(RATE)))
    )


def available_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that report a response rate, with both the raw string and its parsed value."""
    reported = read_raw(spark, data_dir).filter(is_available(col(RATE)))
    return reported.select(
        "provider_id",
        "source_measure_id",
        RATE,
        to_number(col(RATE)).alias(BACKFILLED_RATE),
    )


def score_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct star rating and linear mean survey questions."""
    is_score = contains_any(col("survey_question"), "star rating", "linear mean")
    return (
        read_star(spark, data_dir)
        .survey.filter(is_score)
        .select("survey_question")
        .distinct()
    )


def preview_fact_rates(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first fact rows that have a backfilled rate, in deterministic order."""
    backfilled = read_star(spark, data_dir).fact.filter(isnotnull(BACKFILLED_RATE))
    rates = backfilled.select("measure_id", "hospital_id", BACKFILLED_RATE)
    return rates.orderBy("hospital_id", "measure_id", BACKFILLED_RATE).limit(rows)


def distinct_hospital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct (hospital, measure, backfilled rate) in the fact table, with a row number for review."""
    columns = ["hospital_id", "measure_id", BACKFILLED_RATE]
    return add_surrogate_key(
        read_star(spark, data_dir).fact.select(*columns).distinct(), "row_no", columns
    )


def completed_survey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw value of the completed surveys column, most frequent first."""
    return profiles.count_values(read_raw(spark, data_dir), SURVEYS).orderBy(
        desc("row_count"), SURVEYS
    )


def star_footnote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw star ratings by footnote. Footnotes explain why a rating is missing."""
    return values.star_ratings_by_footnote(read_raw(spark, data_dir)).orderBy(
        STARS, STAR_FOOTNOTE
    )


def fact_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's six numeric columns."""
    return profiles.profile_columns(
        read_star(spark, data_dir).fact, [*NUMBER_TYPES, BACKFILLED_RATE]
    )


def overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response rate and mean completed survey count for the raw and fact tables."""
    means = [
        avg(RATE).alias("avg_response_rate"),
        avg(SURVEYS).alias("avg_completed_surveys"),
    ]
    raw = read_raw(spark, data_dir).select(raw_number(RATE), raw_number(SURVEYS))
    fact = read_star(spark, data_dir).fact
    return raw.agg(lit("raw").alias("source"), *means).unionByName(
        fact.agg(lit("fact").alias("source"), *means)
    )


def measures_per_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct measures per raw response rate. High counts indicate that the rate is not measure-specific."""
    counts = profiles.count_distinct_by(
        read_raw(spark, data_dir), RATE, "source_measure_id", "measure_count"
    )
    return counts.orderBy(desc("measure_count"), RATE)


def rate_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct response rates per hospital and per measure, highest count first."""
    return grain.rate_variation(read_star(spark, data_dir).fact).orderBy(
        desc("distinct_rates"), "grain", "member_id"
    )


def mean_rate_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response rate per measure in the fact table."""
    return (
        read_star(spark, data_dir)
        .fact.groupBy("measure_id")
        .agg(avg(RATE).alias("avg_response_rate"))
    )


def raw_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw numeric values as valid or by error type, per state and column."""
    return values.profile_value_quality(read_raw(spark, data_dir))


def value_domain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value domains of the raw and fact tables to find values present in only one."""
    return values.compare_value_domains(
        read_raw(spark, data_dir), read_star(spark, data_dir).fact
    )


def zero_coercion_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in each state's mean response rate when unparseable values are coerced to zero."""
    return values.coercion_bias(read_raw(spark, data_dir))


def footnote_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each join condition on the star rating footnote would drop or add."""
    return grain.footnote_match_counts(read_raw(spark, data_dir))


def name_city_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the providers that collide when hospital name and city are used as the join key."""
    return grain.find_name_city_collisions(read_raw(spark, data_dir))


def low_response_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hospitals with too few completed surveys, and which of them still pass the scorecard threshold."""
    return grain.survey_volumes(read_star(spark, data_dir))


def submission_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submission has every measure exactly once, with a single survey count and response rate."""
    return grain.check_submission_consistency(read_raw(spark, data_dir))


def answer_percent_sums(
    spark: SparkSession,
    data_dir: str,
    answer_endings: str = grain.NUMBERED_ANSWER_SUFFIX,
) -> DataFrame:
    """Find the questions whose answer percentages do not sum to 100 within a submission.

    An answer code is its question code plus a suffix from the comma-separated ``answer_endings``,
    such as ``_A_P,_U_P,_SN_P``.
    """
    return grain.find_invalid_answer_totals(
        read_raw(spark, data_dir), endings=split_list(answer_endings)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of providers, locations and results, to size a build before running it."""
    return sizing.estimate_distinct_members(read_raw(spark, data_dir))


def restated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values revised, added or withdrawn in raw submissions that also exist in the star schema."""
    return changes.find_restatements(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift between the latest loaded period and the archived delivery."""
    return changes.compute_drift(
        read_raw(spark, data_dir),
        get_valid_records(validate_archive(read_csv_lines(spark, data_dir))),
    )
