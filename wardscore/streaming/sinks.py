"""Idempotent table sinks for micro-batches.

Spark may replay the last batch after a restart. Each batch therefore writes under its own id, and a replay
replaces the earlier output, so no rows are lost or duplicated. Batch ids are consecutive from zero, so a batch
can locate earlier batches by name without listing them.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructField, StructType

from wardscore.operators.columns import conform_to_schema
from wardscore.operators.ordering import first_per_key
from wardscore.operators.updates import upsert
from wardscore.schemas import LONG
from wardscore.sources.store import Store
from wardscore.sources.tables import create_local_dataframe


def format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def read_batches(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


@dataclass(frozen=True)
class BatchTable:
    """A table stored as one partition per micro-batch."""

    store: Store
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's partition and return it as read back from storage."""
        return self.store.replace(
            self._piece(batch_id), conform_to_schema(df, self.schema)
        )

    def has(self, batch_id: int) -> bool:
        return self.store.exists(self._piece(batch_id))

    def last_batch_id(self) -> int:
        """Find the latest committed batch id by exponential search, or return -1 if there is none."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda batch_id: not self.has(batch_id),
            )
            - 1
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default. Negative batch ids yield no rows."""
        if batch_ids is None:
            paths = self.store.locations(self.name, "batch-*")
        else:
            paths = [
                self.store.location(self._piece(batch_id))
                for batch_id in batch_ids
                if batch_id >= 0
            ]
        return read_batches(self.store.spark, paths, self.schema)

    def read_last(self) -> DataFrame:
        """Read only the latest batch, for tables where each batch writes a full snapshot."""
        return self.read([self.last_batch_id()])

    def _piece(self, batch_id: int) -> str:
        return f"{self.name}/{format_batch_name(batch_id)}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads apply recent changes to the latest snapshot. A new snapshot is written every ``snapshot_every``
    batches to limit the number of changes to merge.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._changes = BatchTable(
            store,
            f"{name}/changes",
            StructType([*schema, StructField("batch_id", LONG)]),
        )
        self._snapshots = BatchTable(store, f"{name}/snapshots", schema)
        self._key = key
        self._snapshot_every = snapshot_every

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes (at most one row per key) and return them as read back from storage."""
        written_df = self._changes.write(
            changes.withColumn("batch_id", lit(batch_id)), batch_id
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.write(self.read(), batch_id)
        return written_df.drop("batch_id")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of the given batch, or the latest batch by default."""
        last_id = self._changes.last_batch_id() if batch_id is None else batch_id
        expected_snapshot_ids = range(
            self._snapshot_every - 1, last_id + 1, self._snapshot_every
        )
        snapshot_id = next(
            filter(self._snapshots.has, reversed(expected_snapshot_ids)), -1
        )
        recent_changes = self._changes.read(range(snapshot_id + 1, last_id + 1))
        latest_changes = first_per_key(
            recent_changes, self._key, desc("batch_id")
        ).drop("batch_id")
        if snapshot_id < 0:
            return latest_changes
        return upsert(
            self._snapshots.read([snapshot_id]),
            latest_changes,
            self._key,
            null_safe=self._key,
        )
