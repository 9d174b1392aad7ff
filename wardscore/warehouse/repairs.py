"""Repair orphaned foreign keys, placeholder zeros and duplicates left in the fact table by faulty loads."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
)

from wardscore.operators.joins import flag_match, find_unmatched_keys
from wardscore.schemas import ANSWER_PERCENT, INT, NUMBER_TYPES, SURVEYS
from wardscore.sources.scratch import materialize
from wardscore.warehouse.star import DIMENSIONS, TABLES, Star


def with_orphan_reason(star: Star) -> DataFrame:
    """Return the fact table with a ``reason`` naming each row's first null or orphaned foreign key, or null if none."""
    df, reasons = star.fact, []
    for role, table in DIMENSIONS.items():
        # There are usually few enough orphaned keys to broadcast, which avoids shuffling the fact table.
        orphan_keys = materialize(
            find_unmatched_keys(star.fact, star.table(role), [table.key])
        )
        df = flag_match(df, orphan_keys, [table.key], f"lacks_{role}")
        is_null = isnull(table.key)
        reasons.append(
            when(is_null, f"null_{table.key}").when(
                col(f"lacks_{role}"), f"orphan_{table.key}"
            )
        )
    return df.select(*star.fact.columns, coalesce(*reasons).alias("reason"))


def deduplicate_fact(fact: DataFrame) -> DataFrame:
    """Return the most complete row per hospital and measure, with its group's ``source_rows`` and ``has_conflict``.

    Zeros are placeholders for values that a load could not parse, so they are set to null first. An answer percent
    can legitimately be zero, so it is nulled only if the survey count is also zero. Ties in completeness are broken
    by larger values, then by smaller ids.
    """
    is_placeholder = {name: col(name) == 0 for name in NUMBER_TYPES}
    is_placeholder[ANSWER_PERCENT] &= is_placeholder[SURVEYS]
    cleaned = fact.withColumns(
        {
            name: when(condition, None).otherwise(col(name))
            for name, condition in is_placeholder.items()
        }
    )

    rank_key = struct(
        sum(isnotnull(name).cast(INT) for name in NUMBER_TYPES),
        *NUMBER_TYPES,
        bitwise_not("country_id"),
        bitwise_not("survey_id"),
        struct(*TABLES["fact"].schema.names).alias("row"),
    )
    groups = cleaned.groupBy("hospital_id", "measure_id").agg(
        F.max(rank_key).alias("best"),
        count("*").alias("source_rows"),
        reduce(
            or_, (~F.min(name).eqNullSafe(F.max(name)) for name in NUMBER_TYPES)
        ).alias("has_conflict"),
    )
    return groups.select("best.row.*", "source_rows", "has_conflict")
