"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardscore.sources.store import Store


class StreamJob(ABC):
    """Keeps a store's tables up to date. Checkpoints to the same store, so a restarted job resumes."""

    name: ClassVar[str]

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start consuming the stream. ``trigger`` options are passed to Spark, e.g. ``availableNow=True``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _consume(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        trigger: dict,
        checkpoint_name: str = "main",
    ) -> StreamingQuery:
        checkpoint_dir = self.store.root / "progress" / self.name / checkpoint_name
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir.path)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()
