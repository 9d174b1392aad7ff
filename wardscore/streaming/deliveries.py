"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wardscore.concurrency import run_concurrently
from wardscore.operators.joins import lookup
from wardscore.schemas import BOOLEAN, LONG, RAW_COLUMNS, TEXT, schema_of
from wardscore.sources.deliveries import (
    QUARANTINE_TABLE,
    validate_delivery,
    get_valid_records,
    get_rejected_lines,
)
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE
from wardscore.streaming.job import StreamJob
from wardscore.streaming.sinks import BatchTable, format_batch_name, read_batches

_LOADED_SCHEMA = schema_of(file_name=TEXT, **dict.fromkeys(RAW_COLUMNS, TEXT))
_REJECTED_SCHEMA = schema_of(file_name=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT)
_FILES_SCHEMA = schema_of(file_name=TEXT, accepted=BOOLEAN)


class DeliveryLoader(StreamJob):
    """Appends each incoming file's valid records to the raw table and quarantines its rejected lines.

    Consumes ``read_delivery(spark.readStream, folder)``. Files must be moved into the folder with an atomic
    rename, so that the header and records land in the same micro-batch.
    """

    name = "delivery_loader"

    def __init__(self, store: Store):
        super().__init__(store)
        self.quarantine = BatchTable(store, QUARANTINE_TABLE, _REJECTED_SCHEMA)
        self.files = BatchTable(store, "delivered_files", _FILES_SCHEMA)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        return [self._consume(stream, self._load, trigger)]

    def result(self) -> DataFrame:
        """Return each file's acceptance status and its counts of loaded rows, rejected lines and providers."""
        loaded_df = read_batches(
            self.store.spark, self.store.appended(RAW_TABLE), _LOADED_SCHEMA
        )
        loaded_counts = loaded_df.groupBy("file_name").agg(
            count("*").alias("loaded_rows"),
            count_distinct("provider_id").alias("providers"),
        )
        rejected_counts = (
            self.quarantine.read()
            .groupBy("file_name")
            .agg(count("*").alias("rejected_lines"))
        )
        files = lookup(
            lookup(self.files.read(), loaded_counts, ["file_name"], "left"),
            rejected_counts,
            ["file_name"],
            "left",
        )
        count_cols = (
            zeroifnull(name).alias(name)
            for name in ("loaded_rows", "rejected_lines", "providers")
        )
        return files.select("file_name", "accepted", *count_cols)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            validated_df = validate_delivery(batch_df, scratch)
            file_status_df = validated_df.filter(col("line_no") == 1).select(
                "file_name", "accepted"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.store.append(
                    RAW_TABLE,
                    format_batch_name(batch_id),
                    get_valid_records(validated_df),
                ),
                lambda: self.quarantine.write(
                    get_rejected_lines(validated_df), batch_id
                ),
                lambda: self.files.write(file_status_df, batch_id),
            )
