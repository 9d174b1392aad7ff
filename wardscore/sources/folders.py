"""File system operations missing from the DataFrame API, for any storage Spark is configured to access."""

import posixpath
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self.on_file_system()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        fs, path = self.on_file_system()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def finished_matches(self, pattern: str) -> list["Folder"]:
        """Return the sorted subfolders that match ``pattern`` and have a success marker, using a single glob call."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        fs, marker_glob = (
            Folder(self.spark, escaped_path) / pattern / _SUCCESS_MARKER
        ).on_file_system()
        paths = (
            marker.getPath().getParent().toString()
            for marker in fs.globStatus(marker_glob) or []
        )
        return [Folder(self.spark, path) for path in sorted(paths)]

    def put_text(self, name: str, text: str) -> None:
        """Write a small file via a temporary file and a rename, so that readers never see a partial write."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        fs, temp_path = (self / f".{name}-{uuid.uuid4().hex}").on_file_system()
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(
            fs.makeQualified(temp_path),
            fs.makeQualified((self / name).on_file_system()[1]),
            options,
        )

    def get_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        fs, path = (self / name).on_file_system()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def way_to(self, other: "Folder") -> str:
        """Return the relative path to another folder on the same file system."""
        return posixpath.relpath(
            other._qualified().toUri().getPath(), self._qualified().toUri().getPath()
        )

    def follow(self, relative_path: str) -> "Folder":
        """Resolve a relative path against this folder. This is the inverse of ``way_to``."""
        return Folder(self.spark, (self / relative_path)._qualified().toString())

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def mark(self, marker: str) -> None:
        """Create an empty marker file if it does not already exist."""
        fs, path = (self / marker).on_file_system()
        if not fs.exists(path):
            fs.create(path).close()

    def is_finished(self) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
        return self.is_marked(_SUCCESS_MARKER)

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker, which Spark also writes unless configured not to."""
        self.mark(_SUCCESS_MARKER)

    def on_file_system(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _qualified(self):
        fs, path = self.on_file_system()
        return fs.makeQualified(path)
