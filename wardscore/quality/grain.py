"""Table grain checks: one submission per provider and period, and key uniqueness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_replace,
    sha2,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from wardscore.functions.parsing import raw_date, raw_number
from wardscore.operators.joins import lookup, hint_shuffle_join
from wardscore.operators.partitions import repartition_by_key
from wardscore.operators.profiles import count_distinct_by, count_values
from wardscore.schemas import (
    ANSWER_PERCENT,
    LINEAR_MEAN,
    PERIOD,
    RATE,
    RAW_COLUMNS,
    STAR_FOOTNOTE,
    SURVEYS,
)
from wardscore.warehouse.cleaning import MIN_SURVEYS
from wardscore.warehouse.dimensions import SURVEY_KEY
from wardscore.warehouse.star import Star, star_join

EXPECTED_MEASURES_PER_SUBMISSION = 50

# Regex for the suffix appended to a question code to form an answer-percent measure code.
NUMBERED_ANSWER_SUFFIX = "_P[0-9]"


def check_submission_consistency(
    raw: DataFrame, expected_measures: int = EXPECTED_MEASURES_PER_SUBMISSION
) -> DataFrame:
    """Check that each provider and period end has every measure once, one survey count and one response rate."""
    # Compare rows by SHA-256 digest to avoid shuffling their full contents.
    digest = unhex(sha2(to_json(array(*RAW_COLUMNS)), 256))
    submission_key = ["provider_id", "measure_end_date"]
    end_date = raw_date("measure_end_date")
    result_key = [*submission_key, "source_measure_id"]
    hashed = repartition_by_key(
        raw.select(
            "provider_id", end_date, "source_measure_id", digest.alias("digest")
        ),
        result_key,
        raw.count(),
    )
    with_previous = hashed.withColumn(
        "previous",
        lag("digest").over(Window.partitionBy(*result_key).orderBy("digest")),
    )
    counts = with_previous.groupBy(*submission_key).agg(
        count("*").alias("row_count"),
        count_if(col("digest") == col("previous")).alias("exact_repeats"),
        count_if(isnull("previous") & isnotnull("source_measure_id")).alias("measures"),
    )
    # Each distinct count shuffles its own copy of the input, so deduplicate first to keep it small.
    distinct_values = (
        raw.select(*submission_key, SURVEYS, RATE)
        .distinct()
        .withColumn("measure_end_date", end_date)
    )
    distinct_counts = distinct_values.groupBy(*submission_key).agg(
        count_distinct(SURVEYS).alias("count_texts"),
        count_distinct(RATE).alias("rate_texts"),
    )
    submissions = lookup(
        counts,
        hint_shuffle_join(distinct_counts),
        submission_key,
        null_safe=submission_key,
    )
    is_complete = (col("row_count") == expected_measures) & (
        col("measures") == expected_measures
    )
    return submissions.withColumn(
        "is_consistent", is_complete & (greatest("count_texts", "rate_texts") <= 1)
    )


def find_invalid_answer_totals(
    raw: DataFrame,
    tolerance: float = 1,
    endings: Sequence[str] = (NUMBERED_ANSWER_SUFFIX,),
) -> DataFrame:
    """Return each submission's questions whose answer percentages do not sum to 100 within the rounding tolerance.

    Duplicate answers resolve to the maximum value. Totals are summed as decimals, so floating-point error
    never flags a total that lies exactly on the tolerance.
    """
    code = col("source_measure_id")
    suffix_pattern = rf"(?:{'|'.join(endings)})\z"
    question_code = regexp_replace(code, suffix_pattern, "").alias("question_code")
    percent = raw_number(ANSWER_PERCENT)
    question_key = ["provider_id", "measure_end_date", "question_code"]
    parsed = (
        raw.filter(code.rlike(suffix_pattern))
        .select(
            "provider_id", raw_date("measure_end_date"), question_code, code, percent
        )
        .dropna()
    )
    answers = (
        repartition_by_key(parsed, question_key, raw.count())
        .groupBy(*question_key, code)
        .agg(F.max(ANSWER_PERCENT).alias("percent"))
    )
    totals = answers.groupBy(*question_key).agg(
        count("*").alias("answers"),
        F.sum(col("percent").cast("decimal(25,15)")).alias("percent_total"),
    )
    total = col("percent_total")
    return totals.filter(F.abs(total - 100) > tolerance).withColumn(
        "percent_total", total.cast("double")
    )


def footnote_match_counts(raw: DataFrame) -> DataFrame:
    """Count the fact rows that each ``footnote_match`` setting would produce, per question.

    The three join cardinalities are derived from dimension member counts, without running the joins.
    """
    answers = (
        count_values(raw, *SURVEY_KEY)
        .groupBy("survey_question", "answer_description")
        .agg(
            F.sum("row_count").alias("rows"),
            F.sum(when(isnotnull(STAR_FOOTNOTE), col("row_count")).otherwise(0)).alias(
                "rows_with_footnote"
            ),
            count("*").alias("members"),
        )
    )
    has_join_keys = isnotnull("survey_question") & isnotnull("answer_description")
    return answers.groupBy("survey_question").agg(
        F.sum("rows").alias("null_safe_rows"),
        F.sum(when(has_join_keys, col("rows_with_footnote")).otherwise(0)).alias(
            "strict_rows"
        ),
        F.sum(when(has_join_keys, col("rows") * col("members")).otherwise(0)).alias(
            "ignore_rows"
        ),
    )


def find_name_city_collisions(raw: DataFrame) -> DataFrame:
    """Return the (hospital name, city) pairs that map to more than one provider id."""
    non_null = raw.filter(isnotnull("hospital_name") & isnotnull("city"))
    hospitals = count_values(
        non_null, "hospital_name", "city", "provider_id", "state", "location"
    )
    pairs = hospitals.groupBy("hospital_name", "city").agg(
        count_distinct("provider_id").alias("providers"),
        count_distinct("state").alias("states"),
        count_distinct("location").alias("locations"),
        F.sum("row_count").alias("raw_rows"),
    )
    return pairs.filter(col("providers") > 1)


def rate_variation(fact: DataFrame) -> DataFrame:
    """Count the distinct response rates per hospital and per measure."""
    by_hospital, by_measure = (
        count_distinct_by(fact, f"{grain}_id", RATE, "distinct_rates").select(
            lit(grain).alias("grain"),
            col(f"{grain}_id").alias("member_id"),
            "distinct_rates",
        )
        for grain in ("hospital", "measure")
    )
    return by_hospital.unionByName(by_measure)


def survey_volumes(star: Star, min_surveys: int = MIN_SURVEYS) -> DataFrame:
    """Total each hospital's completed surveys in two ways: once per period, and across all scored rows.

    The fact table repeats a submission's count on every row, so the row-level sum overcounts. ``slips_through``
    flags low-volume hospitals that would incorrectly meet ``min_surveys`` based on that sum.
    """
    scored_surveys = when(col(LINEAR_MEAN) > 0, col(SURVEYS))
    period_totals = (
        star_join(star, star.fact.filter(isnotnull("hospital_id")), measure=PERIOD)
        .groupBy("hospital_id", *PERIOD)
        .agg(
            F.max(SURVEYS).alias("completed_surveys"),
            F.sum(scored_surveys).alias("summed_over_rows"),
        )
    )
    hospital_totals = period_totals.groupBy("hospital_id").agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("completed_surveys", "summed_over_rows")
        )
    )
    is_low_volume = col("completed_surveys") < min_surveys
    return hospital_totals.withColumns(
        {
            "low_response": is_low_volume,
            "slips_through": is_low_volume & (col("summed_over_rows") >= min_surveys),
        }
    )
