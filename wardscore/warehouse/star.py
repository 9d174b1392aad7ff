"""The five tables of the star schema, and joins from the fact table to its dimensions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wardscore import schemas
from wardscore.operators.joins import lookup
from wardscore.sources.store import Store

# Surrogate keys are valid only within one build, so its five tables are published together under this name.
STAR_BUILDS = "star"


@dataclass(frozen=True)
class StarTable:
    """The storage name and schema of a fact or dimension table."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        """A dimension's surrogate key."""
        return self.schema.names[0]

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a dimension member."""
        return [
            name for name in self.schema.names[1:] if name != schemas.BACKFILLED_RATE
        ]


def _with_backfilled_rate(schema: StructType) -> StructType:
    """Append the backfilled rate column to the schema. It reads as null until a backfill populates it."""
    return StructType([*schema, StructField(schemas.BACKFILLED_RATE, schemas.DOUBLE)])


DIMENSIONS = {
    "geography": StarTable("stored_geography", schemas.GEOGRAPHY),
    "hospital": StarTable("stored_hospital", schemas.HOSPITAL),
    "measure": StarTable("stored_measure", _with_backfilled_rate(schemas.MEASURE)),
    "survey": StarTable("stored_survey", schemas.SURVEY),
}
TABLES = {
    **DIMENSIONS,
    "fact": StarTable("stored_fact", _with_backfilled_rate(schemas.FACT)),
}

# The dimensions that each table references.
FOREIGN_KEYS = {"fact": tuple(DIMENSIONS), "hospital": ("geography",)}


class Star:
    """A star schema of four dimensions and a fact table, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Star":
        """Create a star schema from DataFrames keyed by role."""
        return cls(tables.__getitem__)

    @classmethod
    def stored_in(cls, store: Store) -> "Star":
        """Return the store's current star schema."""
        star_store = resolve_star_store(store)
        return cls(lambda role: star_store.scan(TABLES[role].name, TABLES[role].schema))

    @property
    def geography(self) -> DataFrame:
        return self.table("geography")

    @property
    def hospital(self) -> DataFrame:
        return self.table("hospital")

    @property
    def measure(self) -> DataFrame:
        return self.table("measure")

    @property
    def survey(self) -> DataFrame:
        return self.table("survey")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact")


def resolve_star_store(store: Store) -> Store:
    """Return the store for the latest completed star schema build, falling back to ``store`` itself."""
    return (
        Store(store.spark, store.location(STAR_BUILDS))
        if store.exists(STAR_BUILDS)
        else store
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the current star schema from a data directory."""
    return Star.stored_in(Store(spark, data_dir))


def replace_star_table(store: Store, role: str, df: DataFrame) -> DataFrame:
    """Write a new version of one table in the current star schema and read it back."""
    return resolve_star_store(store).replace(TABLES[role].name, df)


def star_join(
    star: Star, df: DataFrame, how: str = "inner", **attributes: Sequence[str | Column]
) -> DataFrame:
    """Join attributes from the named dimensions to ``df`` by surrogate key, e.g. ``geography=["state"]``.

    An inner join drops rows with a null or orphaned foreign key, so an empty list only checks that the key exists.
    Attributes may be expressions, which are evaluated once per dimension row instead of once per input row.
    """
    for role, columns in attributes.items():
        key = DIMENSIONS[role].key
        df = lookup(df, star.table(role).select(key, *columns), [key], how)
    return df
