"""Streaming jobs that consume the feed of corrected and new survey rows.

Updates are accepted however late they arrive, so there is no watermark and Spark's state store keeps one small
entry per key. Rows are combined map-side before the shuffle, so a high-volume hospital does not cause
skew. ``wardscore.session`` configures RocksDB to keep the state off-heap.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wardscore import schemas
from wardscore.functions.exact import Sums
from wardscore.functions.parsing import raw_date, raw_number
from wardscore.functions.topics import is_topic
from wardscore.operators.joins import semi_join
from wardscore.reports.response_rates import MEAN_RATE
from wardscore.schemas import (
    DATE,
    DOUBLE,
    LINEAR_MEAN,
    LONG,
    NUMBER_TYPES,
    PERIOD,
    RATE,
    SURVEYS,
    TEXT,
    schema_of,
)
from wardscore.sources.store import Store
from wardscore.stats.performance import RESIDUAL, EXPECTED, LABEL, label_performance
from wardscore.stats.regression import LinearModel
from wardscore.streaming.job import StreamJob
from wardscore.streaming.sinks import BatchTable, UpsertTable
from wardscore.warehouse.corrections import (
    IGNORED_UPDATES_TABLE,
    RESULT_KEY,
    VERSION_ORDER,
    is_valid_update,
    latest_value,
)

_SUBMISSION_KEY_TYPES = {"provider_id": TEXT, "measure_end_date": DATE}
_RATE_SUM_TYPES = {"submissions": LONG, **Sums.types("rate")}


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, emitting each update in the first batch that contains it."""
    return _deduplicate_within_batches(
        updates, ["update_id"], ["update_id"]
    ).dropDuplicates(["update_id"])


def build_submission_changelog(
    latest_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Return a batch's latest submission versions with ``sign`` 1 and the versions they supersede with -1."""
    superseded_df = semi_join(previous_df, latest_df, list(_SUBMISSION_KEY_TYPES))
    return latest_df.withColumn("sign", lit(1)).unionByName(
        superseded_df.withColumn("sign", lit(-1))
    )


def _deduplicate_within_batches(
    df: DataFrame, key: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key in each Arrow batch, because stateful operators have no map-side combine."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(name, "ascending") for name in order_by])
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(key)
                .aggregate([("row", "max")])["row_max"]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


class LatestResults(StreamJob):
    """Maintains the latest value and version count of each survey result."""

    name = "latest_results"

    def __init__(self, store: Store):
        super().__init__(store)
        key_types = {
            "provider_id": TEXT,
            "source_measure_id": TEXT,
            **dict.fromkeys(PERIOD, DATE),
        }
        schema = schema_of(**key_types, update_id=LONG, versions=LONG, **NUMBER_TYPES)
        self.results = UpsertTable(store, self.name, schema, RESULT_KEY)
        self.quarantine = BatchTable(store, IGNORED_UPDATES_TABLE, schemas.UPDATES)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        typed_df = stream.filter(is_valid_update()).select(
            "provider_id",
            "source_measure_id",
            *VERSION_ORDER,
            *map(raw_date, PERIOD),
            *map(raw_number, NUMBER_TYPES),
        )
        latest_df = (
            deduplicate_updates(typed_df)
            .groupBy(*RESULT_KEY)
            .agg(
                count("*").alias("versions"),
                latest_value(struct("update_id", *NUMBER_TYPES)).alias("winner"),
            )
            .select(*RESULT_KEY, "versions", "winner.*")
        )
        return [
            self._consume(latest_df, self.results.upsert, trigger),
            self._consume(
                stream.filter(~is_valid_update()),
                self.quarantine.write,
                trigger,
                "quarantine",
            ),
        ]

    def result(self) -> DataFrame:
        return self.results.read()


class StateResponseRates(StreamJob):
    """Maintains each state's response rate over the latest submission versions, weighted by completed surveys.

    The report stores exact sums. Each batch adds its new versions to the previous totals and retracts the
    versions they supersede, looked up in a narrow table with one row per submission. No step runs
    in Python, where a stateful function would hold one DataFrame per submission in the batch.
    """

    name = "state_response_rates"

    def __init__(self, store: Store):
        super().__init__(store)
        self.report = BatchTable(
            store,
            self.name,
            schema_of(state=TEXT, **_RATE_SUM_TYPES, **{MEAN_RATE: DOUBLE}),
        )
        submission_schema = schema_of(
            **_SUBMISSION_KEY_TYPES, state=TEXT, **{RATE: DOUBLE, SURVEYS: LONG}
        )
        self.winners = UpsertTable(
            store,
            f"{self.name}_winners",
            submission_schema,
            list(_SUBMISSION_KEY_TYPES),
        )

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        typed_df = stream.select(
            "provider_id",
            raw_date("measure_end_date"),
            *VERSION_ORDER,
            "state",
            raw_number(RATE),
            raw_number(SURVEYS),
        )
        versions = typed_df.dropna(
            subset=[*_SUBMISSION_KEY_TYPES, *VERSION_ORDER, RATE, SURVEYS]
        )
        latest_df = versions.groupBy(*_SUBMISSION_KEY_TYPES).agg(
            latest_value(struct("state", RATE, SURVEYS)).alias("winner")
        )
        return [
            self._consume(
                latest_df.select(*_SUBMISSION_KEY_TYPES, "winner.*"),
                self._refresh,
                trigger,
            )
        ]

    def result(self) -> DataFrame:
        surveys = Sums.read("rate").weight.alias("completed_surveys")
        return self.report.read_last().select(
            "state", "submissions", surveys, MEAN_RATE
        )

    def _refresh(self, latest_df: DataFrame, batch_id: int) -> None:
        changes = build_submission_changelog(
            self.winners.upsert(latest_df, batch_id), self.winners.read(batch_id - 1)
        )
        delta_cols = {
            "submissions": col("sign"),
            **Sums.of(col(RATE), col("sign") * col(SURVEYS)).named("rate"),
        }
        previous_sums = self.report.read([batch_id - 1]).select(
            "state", *_RATE_SUM_TYPES
        )
        combined_df = (
            changes.withColumns(delta_cols)
            .select(*previous_sums.columns)
            .union(previous_sums)
        )
        sums = combined_df.groupBy("state").agg(
            *(F.sum(name).alias(name) for name in _RATE_SUM_TYPES)
        )
        report = sums.filter(col("submissions") > 0).withColumn(
            MEAN_RATE, Sums.read("rate").rounded_mean()
        )
        self.report.write(report, batch_id)


class DailySubmissions(StreamJob):
    """Counts distinct, redelivered and late updates by submission day and state."""

    name = "daily_submissions"

    def __init__(self, store: Store, late_after_hours: int = 24):
        super().__init__(store)
        self.late_after_hours = late_after_hours
        schema = schema_of(
            submitted_day=DATE,
            state=TEXT,
            updates=LONG,
            redelivered=LONG,
            late_updates=LONG,
        )
        self.days = UpsertTable(store, self.name, schema, ["submitted_day", "state"])

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        deadline = col("submitted_at") + make_dt_interval(
            hours=lit(self.late_after_hours)
        )
        deliveries = stream.filter(isnotnull("submitted_at")).select(
            "update_id",
            col("submitted_at").cast(DATE).alias("submitted_day"),
            "state",
            (col("received_at") > deadline).alias("is_late"),
        )
        # Streaming has no exact distinct count, so union in a flagged copy of each update's first delivery.
        first_deliveries = deduplicate_updates(deliveries).withColumn(
            "is_first", lit(True)
        )
        flagged_df = deliveries.withColumn("is_first", lit(False)).unionByName(
            first_deliveries
        )
        is_first = col("is_first")
        daily_counts = flagged_df.groupBy("submitted_day", "state").agg(
            count_if(is_first).alias("updates"),
            (count_if(~is_first) - count_if(is_first)).alias("redelivered"),
            count_if(is_first & col("is_late")).alias("late_updates"),
        )
        return [self._consume(daily_counts, self.days.upsert, trigger)]

    def result(self) -> DataFrame:
        return self.days.read()


class PerformanceLabels(StreamJob):
    """Labels each submission once it has every score the model needs, and relabels it when a score is corrected."""

    name = "performance_labels"

    def __init__(self, store: Store, model: LinearModel):
        super().__init__(store)
        self.model = model
        schema = schema_of(
            **_SUBMISSION_KEY_TYPES,
            **{model.target: DOUBLE, EXPECTED: DOUBLE, RESIDUAL: DOUBLE, LABEL: TEXT},
        )
        self.labels = UpsertTable(store, self.name, schema, list(_SUBMISSION_KEY_TYPES))

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        value = col(LINEAR_MEAN)
        required_scores = (*self.model.features, self.model.target)
        topic_flags = (
            is_topic(col("survey_question"), score).alias(score)
            for score in required_scores
        )
        scores = (
            stream.select(
                "provider_id",
                raw_date("measure_end_date"),
                *VERSION_ORDER,
                raw_number(LINEAR_MEAN),
                *topic_flags,
            )
            .dropna(subset=[*_SUBMISSION_KEY_TYPES, "submitted_at"])
            .filter(value > 0)
            .groupBy(*_SUBMISSION_KEY_TYPES)
            .agg(
                *(
                    latest_value(value, where=col(score)).alias(score)
                    for score in required_scores
                )
            )
        )
        labelled_df = label_performance(scores, self.model).drop(*self.model.features)
        return [self._consume(labelled_df, self.labels.upsert, trigger)]

    def result(self) -> DataFrame:
        return self.labels.read()
