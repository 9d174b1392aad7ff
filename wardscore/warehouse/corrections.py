"""Validate the feed of corrected and new survey rows and resolve the latest version of each result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, max_by, struct, when
from pyspark.sql.types import StructType

from wardscore.functions.parsing import to_date
from wardscore.operators.columns import conform_to_schema
from wardscore.operators.joins import hint_shuffle_join
from wardscore.operators.ordering import first_per_key
from wardscore.operators.sieve import split_by_candidate_keys
from wardscore.operators.updates import upsert
from wardscore.schemas import PERIOD, RAW, UPDATES
from wardscore.sources.scratch import materialize

IGNORED_UPDATES_TABLE = "quarantine/ignored_updates"

# Natural key of a survey result, with the period columns parsed as dates.
RESULT_KEY = ("provider_id", "source_measure_id", *PERIOD)

# The latest version of a result is the one that sorts highest on these columns, regardless of arrival order.
VERSION_ORDER = ("submitted_at", "update_id")

# The merged raw table stores version columns with each row, so that data and version are replaced atomically.
MERGED_RAW = StructType([*RAW, *(UPDATES[name] for name in VERSION_ORDER)])


def is_valid_update() -> Column:
    """Return a predicate that is true for updates with a complete result key and a submission timestamp."""
    required_cols = [
        col("provider_id"),
        col("source_measure_id"),
        *(to_date(col(name)) for name in PERIOD),
    ]
    is_valid = isnotnull("submitted_at")
    for column in required_cols:
        is_valid &= column.isNotNull()
    return is_valid


def latest_value(value: Column, where: Column | None = None) -> Column:
    """Return an aggregate that takes ``value`` from the group's latest version, among rows matching ``where`` if given."""
    version = struct(*VERSION_ORDER)
    return max_by(value, version if where is None else when(where, version))


def apply_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each result's latest update into the raw table, recording its version in the ``VERSION_ORDER`` columns.

    Raw rows that already have a version came from an earlier merge and are replaced only by a later submission.
    Raw rows are wide, so only those that may have an update are shuffled.
    """
    date_cols = {f"_{name}": to_date(col(name)) for name in PERIOD}
    merge_key = ["provider_id", "source_measure_id", *date_cols]
    current_df = conform_to_schema(raw, MERGED_RAW).withColumns(date_cols)
    valid_updates = (
        updates.filter(is_valid_update())
        .withColumns(date_cols)
        .select(*current_df.columns)
    )
    versions = valid_updates.union(current_df.filter(isnotnull("submitted_at")))
    latest_df = materialize(
        first_per_key(versions, merge_key, *map(desc, VERSION_ORDER))
    )
    candidate_df, unchanged_df = split_by_candidate_keys(
        current_df, latest_df.select(*merge_key)
    )
    return (
        upsert(hint_shuffle_join(candidate_df), latest_df, merge_key)
        .unionByName(unchanged_df)
        .select(*MERGED_RAW.names)
    )
