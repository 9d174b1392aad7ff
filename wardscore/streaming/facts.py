"""Incremental aggregation of state scores from a stream of fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode
from pyspark.sql.streaming import StreamingQuery

from wardscore.functions.exact import Sums
from wardscore.functions.topics import topics_of
from wardscore.schemas import DOUBLE, LINEAR_MEAN, LONG, SURVEYS, TEXT, schema_of
from wardscore.sources.store import Store
from wardscore.streaming.job import StreamJob
from wardscore.streaming.sinks import BatchTable
from wardscore.warehouse.star import Star, star_join

_SUM_TYPES = {"row_count": LONG, **Sums.types("plain"), **Sums.types("weighted")}


class StateScores(StreamJob):
    """Maintains the unweighted and survey-weighted mean score per state and topic.

    The scorecard stores exact sums alongside the means. Each micro-batch adds its sums to the previous batch's
    totals, so it is idempotent and its cost depends only on its own rows. Joins run as batch joins, which
    unlike stream-static joins benefit from adaptive broadcasting and skew handling.
    """

    name = "state_scores"

    def __init__(self, store: Store, dimensions: Star):
        super().__init__(store)
        self.dimensions = dimensions
        schema = schema_of(
            state=TEXT,
            score=TEXT,
            **_SUM_TYPES,
            mean_score=DOUBLE,
            weighted_score=DOUBLE
        )
        self.scorecard = BatchTable(store, self.name, schema)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        scored_df = stream.filter(col(LINEAR_MEAN) > 0).select(
            "country_id", "survey_id", LINEAR_MEAN, SURVEYS
        )
        return [self._consume(scored_df, self._refresh, trigger)]

    def result(self) -> DataFrame:
        return self.scorecard.read_last().select(
            "state", "score", "row_count", "mean_score", "weighted_score"
        )

    def _refresh(self, facts: DataFrame, batch_id: int) -> None:
        previous_sums = self.scorecard.read([batch_id - 1]).select(
            "state", "score", *_SUM_TYPES
        )
        combined_df = self._sums_of(facts).unionByName(previous_sums)
        sums = combined_df.groupBy("state", "score").agg(
            *(F.sum(name).alias(name) for name in _SUM_TYPES)
        )
        mean_cols = {
            "mean_score": Sums.read("plain").rounded_mean(),
            "weighted_score": Sums.read("weighted").rounded_mean(),
        }
        self.scorecard.write(sums.withColumns(mean_cols), batch_id)

    def _sums_of(self, facts: DataFrame) -> DataFrame:
        topic = explode(topics_of(col("survey_question"))).alias("score")
        value_counts = (
            star_join(self.dimensions, facts, survey=[topic])
            .groupBy("country_id", "score", LINEAR_MEAN)
            .agg(count("*").alias("row_count"), F.sum(SURVEYS).alias("surveys"))
        )
        value = col(LINEAR_MEAN)
        sum_cols = Sums.of(value, col("row_count")).named("plain") | Sums.of(
            value, col("surveys")
        ).named("weighted")
        with_state_df = star_join(
            self.dimensions, value_counts.withColumns(sum_cols), geography=["state"]
        )
        return with_state_df.select("state", "score", *_SUM_TYPES)
