"""Deterministic sampling and bootstrap resampling, independent of row order and partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardscore.functions.exact import Sums
from wardscore.operators.joins import lookup
from wardscore.operators.ordering import add_surrogate_key
from wardscore.schemas import TARGET
from wardscore.sources.scratch import materialize

_RESAMPLE_BATCH_SIZE = 200


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of n rows and add their sampling ``weight``.

    Rows are selected by a hash of their unique ``key``, so task retries produce the same sample.
    """
    ranked_df = add_surrogate_key(
        df.withColumn("lot", xxhash64(lit(seed), key)), "place", [stratum, "lot", key]
    )
    sample_size = expr(f"(count(*) + {one_in - 1}) div {one_in}")
    strata = ranked_df.groupBy(stratum).agg(
        (F.min("place") + sample_size).alias("cut"),
        (count("*") / sample_size).alias("weight"),
    )
    joined_df = lookup(ranked_df, materialize(strata), [stratum], null_safe=[stratum])
    return joined_df.where(col("place") < col("cut")).select(*df.columns, "weight")


def bootstrap_means(
    scores: DataFrame,
    by: str = "state",
    score: str = TARGET,
    min_rows: int = 20,
    confidence: float = 0.95,
    resamples: int = 4000,
    seed: int = 0,
    scores_per_task: int = 20_000,
) -> DataFrame:
    """Return ``mean_score`` and its percentile bootstrap interval for each group with at least ``min_rows`` scores.

    Sampling n scores with replacement is one multinomial draw over the group's distinct scores, so the resampling
    cost does not depend on the row count. High-cardinality groups are split into hash buckets. Every task makes
    the same seeded draw of the per-bucket sample sizes, then samples within its own bucket.
    """
    histogram = materialize(
        scores.dropna(subset=[score]).groupBy(by, score).agg(count("*").alias("rows"))
    )
    groups = histogram.groupBy(by).agg(
        F.sum("rows").alias("hospitals"),
        Sums.of(col(score), col("rows")).map(F.sum).mean().alias("mean_score"),
        ceil(count("*") / scores_per_task).alias("n_shares"),
    )
    groups = materialize(groups.where(col("hospitals") >= min_rows))
    bucket_id = pmod(xxhash64(score), "n_shares").alias("share")
    buckets = (
        lookup(histogram, groups, [by], null_safe=[by])
        .groupBy(by, bucket_id)
        .agg(
            F.sum("rows").alias("size"),
            sort_array(collect_list(struct(score, "rows"))).alias("cells"),
        )
    )
    bucket_sizes = buckets.groupBy(by).agg(
        sort_array(collect_list(struct("share", "size"))).alias("layout")
    )

    def resample_bucket(
        position: int, sizes: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        draws = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), resamples
        )[:, position - 1]
        rng = np.random.default_rng([seed, position])
        batches = np.array_split(draws, resamples // _RESAMPLE_BATCH_SIZE + 1)
        return (
            np.concatenate(
                [
                    rng.multinomial(batch, counts / counts.sum()) @ values
                    for batch in batches
                ]
            )
            / sizes.sum()
        )

    @pandas_udf("array<double>")
    def resample_udf(
        positions: pd.Series, sizes: pd.Series, values: pd.Series, counts: pd.Series
    ) -> pd.Series:
        return pd.Series(map(resample_bucket, positions, sizes, values, counts))

    joined_df = lookup(
        lookup(buckets, bucket_sizes, [by], null_safe=[by]),
        groups,
        [by],
        null_safe=[by],
    )
    deviations = transform(col("cells")[score], lambda value: value - col("mean_score"))
    partials = resample_udf(
        array_position("layout.share", col("share")),
        "layout.size",
        deviations,
        "cells.rows",
    )
    group_cols = [by, "hospitals", "mean_score"]
    resampled = joined_df.repartition(by, "share").select(
        *group_cols, posexplode(partials).alias("resample", "part")
    )
    mean_deviations = resampled.groupBy(*group_cols, "resample").agg(
        F.sum("part").alias("shift")
    )
    return mean_deviations.groupBy(*group_cols).agg(
        (col("mean_score") + percentile("shift", (1 - confidence) / 2)).alias(
            "lower_bound"
        ),
        (col("mean_score") + percentile("shift", (1 + confidence) / 2)).alias(
            "upper_bound"
        ),
    )
