"""Compute the distinct values of multiple keys in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from wardscore.sources.scratch import Scratch


def get_distinct_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], scratch: Scratch
) -> tuple[list[DataFrame], int]:
    """Return each key's distinct values, including nulls, and the input row count. ``keys`` must not repeat a key."""
    columns = list(dict.fromkeys(name for key in keys for name in key))
    observation = Observation()
    groups = df.groupingSets(keys, *columns).agg(
        F.grouping_id().alias("_left_out"), count("*").alias("_rows")
    )
    materialized = scratch.materialize(
        groups.observe(observation, zeroifnull(F.sum("_rows")).alias("rows"))
    )

    def select_key_values(key: Sequence[str]) -> DataFrame:
        # The grouping id has one bit per column, set when that column is not in the grouping set.
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in key
        )
        return materialized.filter(col("_left_out") == grouping_id).select(*key)

    return [select_key_values(key) for key in keys], observation.get["rows"] // len(
        keys
    )
