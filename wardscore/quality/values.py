"""Value-level checks: numeric column profiles and the bias introduced by coercing invalid values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when, zeroifnull

from wardscore.functions.parsing import NOT_APPLICABLE, NOT_AVAILABLE, to_number
from wardscore.operators.joins import lookup, aggregate_by_key
from wardscore.operators.profiles import count_values
from wardscore.schemas import (
    ANSWER_PERCENT,
    LINEAR_MEAN,
    NUMBER_TYPES,
    RATE,
    STAR_FOOTNOTE,
    STARS,
    SURVEYS,
)

# Inclusive (min, max) bounds for each numeric column.
VALID_RANGES = {
    SURVEYS: (0, math.inf),
    STARS: (1, 5),
    RATE: (0, 100),
    LINEAR_MEAN: (0, 100),
    ANSWER_PERCENT: (0, 100),
}

_QUALITY_CATEGORIES = (
    "null_rows",
    "not_available",
    "not_applicable",
    "unreadable",
    "out_of_range",
    "valid_rows",
)


def profile_value_quality(raw: DataFrame) -> DataFrame:
    """Count null, sentinel, unparseable, out-of-range and valid values per state and numeric column."""
    text = col("text")
    number = col("numeric_value")
    in_range = coalesce(
        *(
            when(col("column_name") == name, number.between(*bounds))
            for name, bounds in VALID_RANGES.items()
        )
    )
    category = (
        when(text.isNull(), "null_rows")
        .when(text == NOT_AVAILABLE, "not_available")
        .when(text == NOT_APPLICABLE, "not_applicable")
        .when(number.isNull(), "unreadable")
        .when(~in_range, "out_of_range")
        .otherwise("valid_rows")
    )
    classified = _text_frequencies(raw, list(VALID_RANGES), by=["state"]).withColumn(
        "verdict", category
    )
    return classified.groupBy("state", "column_name").agg(
        *(
            F.sum(when(col("verdict") == name, col("row_count")).otherwise(0)).alias(
                name
            )
            for name in _QUALITY_CATEGORIES
        )
    )


def compare_value_domains(
    raw: DataFrame, fact: DataFrame, columns: Sequence[str] = (STARS, LINEAR_MEAN, RATE)
) -> DataFrame:
    """Count occurrences of each numeric value of ``columns`` in the raw and fact tables, with 0 where absent."""
    value_key = ["column_name", "numeric_value"]
    fact_values = fact.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], list(columns), *value_key
    )
    raw_counts = _text_frequencies(raw, columns).select(
        *value_key, col("row_count").alias("raw_rows")
    )
    fact_counts = count_values(fact_values, *value_key).withColumnRenamed(
        "row_count", "fact_rows"
    )
    combined = raw_counts.unionByName(fact_counts, allowMissingColumns=True)
    return combined.groupBy(*value_key).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("raw_rows", "fact_rows"))
    )


def coercion_bias(raw: DataFrame) -> DataFrame:
    """Compare each state's mean response rate with non-numeric strings excluded versus coerced to zero."""
    parsed_rates = {
        "strict": to_number(col(RATE)),
        "coerced": to_number(col(RATE), on_invalid="zero"),
    }
    agg_exprs = []
    for name in parsed_rates:
        row_count = F.sum(when(isnotnull(name), col("row_count")))
        mean = F.sum(col(name) * col("row_count")) / row_count
        agg_exprs += [
            zeroifnull(row_count).alias(f"{name}_rows"),
            mean.alias(f"{name}_mean"),
        ]
    return (
        count_values(raw, "state", RATE)
        .withColumns(parsed_rates)
        .groupBy("state")
        .agg(*agg_exprs)
    )


def star_ratings_by_footnote(raw: DataFrame) -> DataFrame:
    """Count rows per raw star rating and footnote, with each rating's total in ``rating_rows``."""
    pair_counts = count_values(raw, STARS, STAR_FOOTNOTE)
    rating_totals = aggregate_by_key(
        pair_counts, [STARS], F.sum("row_count").alias("rating_rows")
    )
    return lookup(pair_counts, rating_totals, [STARS], null_safe=[STARS])


def _text_frequencies(
    raw: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each column's distinct strings, then parse each string once instead of once per row."""
    counts = count_values(
        raw.unpivot(list(by), list(columns), "column_name", "text"),
        *by,
        "column_name",
        "text",
    )
    parse_exprs = (
        when(col("column_name") == name, to_number(col("text"), NUMBER_TYPES[name]))
        for name in columns
    )
    return counts.withColumn(
        "numeric_value", coalesce(*(expr.cast("double") for expr in parse_exprs))
    )
