"""Scratch space for intermediate data on storage shared by all executors."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardscore.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    return _get_temp_root()


@cache
def _get_temp_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="wardscore-")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the scratch root."""
    return Folder(spark, get_scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for intermediate data, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "scratch")
        self._files, self._path = self._folder.on_file_system()
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def subfolder(self) -> Folder:
        """Return a unique subfolder path without creating it."""
        return self._folder / uuid.uuid4().hex

    def materialize(self, df: DataFrame) -> DataFrame:
        path = self.subfolder().path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch space for the lifetime of the application.

    This truncates lineage, and the result survives executor loss. Spark also gets accurate size statistics, so it
    broadcasts the result only if it is actually small.
    """
    return Scratch(df.sparkSession).materialize(df)
