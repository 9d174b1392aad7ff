"""Versioned table storage, where replacing a table writes a new version."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardscore.operators.columns import conform_to_schema
from wardscore.sources.csv_files import read_csv, write_csv
from wardscore.sources.folders import Folder
from wardscore.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

POINTER_FILE = "CURRENT"

_SHARED_FILE = "_SHARED"
_VERSION_PATTERN = re.compile(r"v[0-9]{6}")


class Store:
    """Versioned tables laid out as ``<root>/<name>/v000001``, ``v000002`` and so on.

    Readers see only the latest committed version. A job can therefore overwrite the table it reads, an interrupted
    write leaves the previous version intact, and nothing is ever deleted. An unversioned ``<root>/<name>.parquet``
    is used as a fallback until a version is committed. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or default to an empty store under the scratch root."""
        self.spark = spark
        self.root = (
            new_scratch_folder(spark, "output")
            if root is None
            else Folder(spark, str(root))
        )

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def tables(self) -> list[str]:
        """List the names of the store's top-level tables."""
        return [
            name
            for name in sorted({n.removesuffix(".parquet") for n in self.root.names()})
            if self.exists(name)
        ]

    def location(self, name: str) -> str:
        """Return the path of the table's current version."""
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(
                f"{self.root.path} holds no finished table named {name}"
            )
        return current.path

    def locations(self, folder: str, pattern: str) -> list[str]:
        """Return the current version path of each table in ``folder`` whose name matches a glob pattern."""
        versions = (self.root / folder).finished_matches(f"{pattern}/v[0-9]*")
        return list(
            {
                version.path.rpartition("/")[0]: version.path for version in versions
            }.values()
        )

    def scan(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files if none is given."""
        paths = [folder.path for folder in self.folders(name)]
        return self.spark.read.schema(
            schema or self.spark.read.parquet(paths[0]).schema
        ).parquet(*paths)

    def folders(self, name: str) -> list[Folder]:
        """List the table's data folders: the current version, the folders it references, and its appended batches."""
        current = Folder(self.spark, self.location(name))
        shared = map(current.follow, current.get_text(_SHARED_FILE).splitlines())
        return [
            current,
            *shared,
            *(
                Folder(self.spark, path)
                for path in self.locations(self._pieces_of(name), "*")
            ),
        ]

    def share(self, name: str, source: "Store") -> None:
        """Shallow-clone the table of the same name from ``source``, without copying data.

        The new version references the source folders by relative path, so both stores must be on the same file system
        and be moved together. Later writes to this table do not affect the source table.
        """
        version = self.next_version(name)
        version.put_text(
            _SHARED_FILE,
            "".join(f"{version.way_to(folder)}\n" for folder in source.folders(name)),
        )
        source.scan(name).limit(0).write.mode("append").parquet(version.path)
        version.mark_finished()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table by writing ``df`` as a new version, and return the data read back."""
        version = self.next_version(name)
        df.write.parquet(version.path)
        version.mark_finished()
        log.info("Stored %s in %s", name, version.path)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table from ``df`` and return the data read back. Fails if the table already exists."""
        if self.exists(name):
            raise FileExistsError(
                f"{self.root.path} already holds a table named {name}"
            )
        return self.replace(name, df)

    def insert(self, name: str, df: DataFrame, schema: StructType) -> DataFrame:
        """Append rows by column name, creating the table if it does not exist, and return the full table.

        Rows are appended to the current version, so unlike ``replace`` this is only as atomic as Spark's job commit.
        """
        conformed_df = conform_to_schema(df, schema)
        if not self.exists(name):
            return self.replace(name, conformed_df)
        if self._newest_finished(name) is None:
            self.replace(name, self.scan(name, schema))
        conformed_df.write.mode("append").parquet(self.location(name))
        return self.scan(name, schema)

    def append(self, name: str, batch_id: str, df: DataFrame) -> None:
        """Append a batch atomically and idempotently, skipping a ``batch_id`` already appended to any version.

        Batches belong to the version they were appended to, so replacing the table replaces them too.
        """
        if not self.exists(name):
            self.replace(name, df.limit(0))
        if not self.appended(name, batch_id):
            self.replace(f"{self._pieces_of(name)}/{batch_id}", df)

    def appended(self, name: str, batch_id: str = "*") -> list[str]:
        """Return the paths of matching batches appended to any version of the table."""
        return self.locations(name, f"after-*/{batch_id}")

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the CSV export ``exports/<name>``, and return the data read back."""
        version = self.next_version(f"exports/{name}")
        write_csv(df, version.path)
        self.announce(f"exports/{name}", version)
        return read_csv(self.spark, version.path, df.schema)

    def announce(self, name: str, version: Folder) -> str:
        """Commit a version, update the ``<name>/CURRENT`` pointer for external tools, and return the pointer's path."""
        version.mark_finished()
        (self.root / name).put_text(POINTER_FILE, f"{version.name}\n")
        pointer_path = (self.root / name / POINTER_FILE).path
        log.info("Published %s, as named in %s", version.path, pointer_path)
        return pointer_path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Compute a report once, store it both as a table and as a CSV export, and return the table."""
        table = self.replace(name, df)
        self.export_csv(name, table)
        return table

    def versions(self, name: str) -> list[Folder]:
        """List all versions of the table, including uncommitted ones, oldest first."""
        table_dir = self.root / name
        return [
            table_dir / version
            for version in table_dir.names()
            if _VERSION_PATTERN.fullmatch(version)
        ]

    def next_version(self, name: str) -> Folder:
        """Return the folder for the table's next version."""
        versions = self.versions(name)
        version_number = int(versions[-1].path[-6:]) + 1 if versions else 1
        return self.root / name / f"v{version_number:06d}"

    def _pieces_of(self, name: str) -> str:
        return f"{name}/after-{self._current(name).name}"

    def _newest_finished(self, name: str) -> Folder | None:
        return next(
            (
                version
                for version in reversed(self.versions(name))
                if version.is_finished()
            ),
            None,
        )

    def _current(self, name: str) -> Folder | None:
        unversioned = self.root / f"{name}.parquet"
        return self._newest_finished(name) or (
            unversioned if unversioned.exists() else None
        )
