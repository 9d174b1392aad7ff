"""Spark session setup for the CLI. The jobs themselves run in any session and never modify its configuration."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only average shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Survey text is repetitive and compresses well, so even a small Parquet split holds many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming queries accept arbitrarily late updates, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column expression dominates planning time for wide aggregations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration, overridden by ``conf``."""
    builder = SparkSession.builder.appName("wardscore").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
