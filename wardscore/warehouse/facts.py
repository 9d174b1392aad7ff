"""Build the fact table by replacing the natural keys in raw rows with the four dimensions' surrogate keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardscore import schemas
from wardscore.functions.parsing import OnInvalid, is_available, raw_number
from wardscore.operators.columns import conform_to_schema
from wardscore.operators.joins import hint_shuffle_hash_join, lookup
from wardscore.sources.scratch import materialize
from wardscore.warehouse.cleaning import standardize_keys
from wardscore.warehouse.dimensions import HOSPITAL_KEY, MEASURE_KEY, SURVEY_KEY
from wardscore.warehouse.star import Star, star_join

FootnoteMatch = Literal["null_safe", "strict", "ignore"]


def fact_survey(
    raw: DataFrame,
    dimensions: Star,
    footnote_match: FootnoteMatch = "null_safe",
    on_invalid: OnInvalid = "null",
) -> DataFrame:
    """Build the typed fact table, by default with exactly one row per raw row.

    The other options reproduce plain SQL loads for reconciliation: ``footnote_match="strict"``
    drops rows without a footnote, ``"ignore"`` duplicates a row for each footnote of its question, and
    ``on_invalid="zero"`` converts sentinels to zero.
    """
    typed_df = raw.withColumns(
        {name: raw_number(name, on_invalid) for name in schemas.NUMBER_TYPES}
    )
    return conform_to_schema(
        _with_member_ids(typed_df, dimensions, footnote_match), schemas.FACT
    )


def fact_survey_reported(
    raw: DataFrame, dimensions: Star, footnote_match: FootnoteMatch = "null_safe"
) -> DataFrame:
    """Build the typed fact table from rows that report a response rate, even if it cannot be parsed."""
    return fact_survey(
        raw.filter(is_available(col(schemas.RATE))), dimensions, footnote_match
    )


def fact_survey_uncast(
    raw: DataFrame, dimensions: Star, footnote_match: FootnoteMatch = "null_safe"
) -> DataFrame:
    """Build the fact table with values left as strings, so that sentinels and invalid entries can be audited."""
    return conform_to_schema(
        _with_member_ids(raw, dimensions, footnote_match), schemas.TEXT_FACT
    )


def _with_member_ids(
    raw: DataFrame, dimensions: Star, footnote_match: FootnoteMatch
) -> DataFrame:
    # Join the survey and measure dimensions first, so their long strings are pruned before the only shuffle join.
    # That join resolves the hospital and geography keys together.
    df = _with_survey_id(standardize_keys(raw), dimensions.survey, footnote_match)
    df = lookup(
        df,
        dimensions.measure.select("measure_id", *MEASURE_KEY),
        MEASURE_KEY,
        null_safe=MEASURE_KEY,
    )
    hospitals = materialize(
        star_join(dimensions, dimensions.hospital, geography=["state", "zip_code"])
    )
    return lookup(
        df, hint_shuffle_hash_join(hospitals), HOSPITAL_KEY, null_safe=HOSPITAL_KEY
    ).select(*schemas.FACT.names)


def _with_survey_id(
    df: DataFrame, survey: DataFrame, footnote_match: FootnoteMatch
) -> DataFrame:
    if footnote_match == "null_safe":
        return lookup(df, survey, SURVEY_KEY, null_safe=SURVEY_KEY)
    if footnote_match == "strict":
        return lookup(df, survey, SURVEY_KEY)
    if footnote_match == "ignore":
        return lookup(
            df,
            survey.drop(schemas.STAR_FOOTNOTE),
            ["survey_question", "answer_description"],
        )
    raise ValueError(
        f"footnote_match must be 'null_safe', 'strict' or 'ignore', not {footnote_match!r}"
    )
