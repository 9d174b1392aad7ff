"""Deduplicate dimension members that earlier loads inserted more than once."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardscore.operators.joins import lookup, lookup_first, anti_join
from wardscore.sources.scratch import materialize
from wardscore.warehouse.star import DIMENSIONS, FOREIGN_KEYS, Star


@dataclass(frozen=True)
class DeduplicationResult:
    """The deduplicated ``star`` and a ``retired`` table that maps each removed id to its replacement."""

    star: Star
    retired: DataFrame


def deduplicate(star: Star) -> DeduplicationResult:
    """Keep the lowest surrogate key for each natural key and remap foreign keys to it.

    Geography is deduplicated first, so hospitals that differ only by a duplicate geography id are also merged. No fact rows
    are added or dropped, and null and orphan keys are unchanged. The fact is joined only to the retired ids, usually few.
    """
    id_mappings: dict[str, DataFrame] = {}

    def remap_foreign_keys(role: str) -> DataFrame:
        df = star.table(role)
        for referenced_role in FOREIGN_KEYS.get(role, ()):
            key = DIMENSIONS[referenced_role].key
            df = lookup(df, id_mappings[referenced_role], [key], "left").withColumn(
                key, coalesce("kept_id", key)
            )
            df = df.drop("kept_id")
        return df

    tables, retired_dfs = {}, []
    for role, dimension in DIMENSIONS.items():
        members, key, natural_key = (
            remap_foreign_keys(role),
            dimension.key,
            dimension.natural_key,
        )
        candidate_df = members.withColumnRenamed(key, "kept_id")
        mapped_df = lookup_first(
            members, candidate_df, natural_key, "kept_id", null_safe=natural_key
        )
        id_mappings[role] = materialize(
            mapped_df.filter(col(key) != col("kept_id")).select(key, "kept_id")
        )
        tables[role] = anti_join(members, id_mappings[role], [key])
        retired_dfs.append(
            id_mappings[role]
            .select(lit(dimension.name), "*")
            .toDF("table_name", "retired_id", "kept_id")
        )
    return DeduplicationResult(
        Star.of(**tables, fact=remap_foreign_keys("fact")),
        reduce(DataFrame.unionByName, retired_dfs),
    )
