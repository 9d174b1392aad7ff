"""Infer metadata for each measure code from the raw data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from wardscore.functions.parsing import raw_number
from wardscore.schemas import ANSWER_PERCENT, LINEAR_MEAN, STARS

CATALOGUE_TABLE = "measure_catalogue"

# Answer code suffixes (regular expressions) and summary rating codes for the known code schemes.
ANSWER_SUFFIXES = (
    "_P[0-9],_A_P,_U_P,_SN_P,_Y_P,_N_P,_A,_SA,_D_SD,_0_6,_7_8,_9_10,_DN,_DY,_PY"
)
SUMMARY_CODES = "PX_ALL_STAR,H_STAR_RATING"

_KIND_TO_COLUMN = {"linear": LINEAR_MEAN, "answer": ANSWER_PERCENT, "star": STARS}


def catalogue_measures(
    raw: DataFrame, answer_suffixes: Sequence[str], summary_codes: Sequence[str]
) -> DataFrame:
    """Return each measure code with its most frequent value ``kind`` and question text.

    For answer measures, ``question_code`` is the measure code with the longest matching suffix removed.
    """
    code = col("source_measure_id")
    question = col("survey_question")
    kind_counts = (
        count(raw_number(column)).alias(kind)
        for kind, column in _KIND_TO_COLUMN.items()
    )
    question_counts = (
        raw.filter(code.isNotNull())
        .groupBy(code, question)
        .agg(count("*").alias("rows"), *kind_counts)
    )

    max_count = nullif(greatest(*map(F.sum, _KIND_TO_COLUMN)), lit(0))
    most_frequent = F.min(when(question.isNotNull(), struct(-col("rows"), question)))
    measures = question_counts.groupBy(code).agg(
        coalesce(
            *(when(F.sum(kind) == max_count, kind) for kind in _KIND_TO_COLUMN)
        ).alias("kind"),
        most_frequent.survey_question.alias("survey_question"),
    )
    suffix_pattern = rf"(?:{'|'.join(answer_suffixes)})\z"
    question_code = when(
        (col("kind") == "answer") & code.rlike(suffix_pattern),
        regexp_replace(code, suffix_pattern, ""),
    )
    return measures.withColumns(
        {"question_code": question_code, "is_summary": code.isin(*summary_codes)}
    )
