"""National and state-level ranks, z-scores and quantiles of hospital scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    ifnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from wardscore.operators.joins import lookup
from wardscore.operators.ordering import add_running_total
from wardscore.schemas import SCORES, TARGET
from wardscore.sources.scratch import materialize

OUTLIER_Z = 3.0
BOX_PLOT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def unpivot_scores(
    scores: DataFrame, id_columns: Sequence[str], columns: Sequence[str] = SCORES
) -> DataFrame:
    """Unpivot the score columns into ``score`` (column name) and ``score_value`` rows, dropping missing values."""
    return scores.unpivot(
        list(id_columns), list(columns), "score", "score_value"
    ).dropna(subset=["score_value"])


def rank_hospitals(scores: DataFrame, score: str = TARGET) -> DataFrame:
    """Return each scored hospital's national rank, state rank and national percentile. Ties share the best rank.

    Distinct scores are ranked and joined back to avoid sorting the hospital rows.
    """
    scored_df = scores.dropna(subset=[score]).select("hospital_id", "state", score)
    frequencies = scored_df.groupingSets(
        [["state", score], [score]], "state", score
    ).agg((grouping("state") == 1).alias("is_national"), count("*").alias("hospitals"))
    cumulative_count = col("running_total")
    total_count = col("group_total")
    ranks = materialize(
        add_running_total(
            frequencies, col("hospitals"), [score], within=["is_national", "state"]
        ).withColumns(
            {
                "rank": total_count - cumulative_count + 1,
                "percentile": 100.0 * cumulative_count / total_count,
            }
        )
    )
    national = ranks.filter("is_national").selectExpr(
        score, "rank national_rank", "percentile national_percentile"
    )
    by_state = ranks.filter("NOT is_national").selectExpr(
        "state", score, "rank state_rank"
    )
    ranked_df = lookup(
        lookup(scored_df, national, [score]),
        by_state,
        ["state", score],
        null_safe=["state"],
    )
    return ranked_df.select(
        *scored_df.columns, "national_rank", "state_rank", "national_percentile"
    )


def z_scores(
    scores: DataFrame, columns: Sequence[str] = SCORES, outlier_z: float = OUTLIER_Z
) -> DataFrame:
    """Compute national and state z-scores for each non-missing score. They are null for zero-variance groups."""
    long_df = unpivot_scores(scores, ["hospital_id", "state"], columns)
    value = col("score_value")
    stddev = when(F.min(value) < F.max(value), F.stddev(value))
    stats = struct(avg(value).alias("mean"), stddev.alias("deviation"))
    national = long_df.groupBy("score").agg(stats.alias("national"))
    stats_df = materialize(
        lookup(
            long_df.groupBy("score", "state").agg(stats.alias("local")),
            national,
            ["score"],
        )
    )

    national_z = (value - col("national.mean")) / col("national.deviation")
    state_z = (value - col("local.mean")) / col("local.deviation")
    return lookup(long_df, stats_df, ["score", "state"], null_safe=["state"]).select(
        "hospital_id",
        "score",
        value,
        national_z.alias("national_z"),
        state_z.alias("state_z"),
        ifnull(F.abs(national_z) > outlier_z, lit(False)).alias("is_outlier"),
    )


def quantiles_by_state(
    scores: DataFrame,
    columns: Sequence[str] = SCORES,
    quantiles: Mapping[str, float] = BOX_PLOT_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate each score's quantiles by state, using mergeable sketches with rank error of about n/``accuracy``."""
    summaries = []
    for name in columns:
        values = percentile_approx(name, list(quantiles.values()), accuracy)
        summaries.append(
            struct(count(name).alias("hospitals"), values.alias("values")).alias(name)
        )
    by_state = (
        scores.groupBy("state")
        .agg(*summaries)
        .unpivot("state", list(columns), "score", "summary")
    )
    quantile_cols = (
        col("summary.values")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return by_state.filter(col("summary.hospitals") > 0).select(
        "state", "score", "summary.hospitals", *quantile_cols
    )
