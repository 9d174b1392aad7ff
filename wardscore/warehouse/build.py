"""Build the full star schema from raw data in resumable stages."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from wardscore.concurrency import run_concurrently
from wardscore.operators.distinct import get_distinct_keys
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store
from wardscore.warehouse import dimensions
from wardscore.warehouse.facts import fact_survey
from wardscore.warehouse.star import (
    DIMENSIONS,
    STAR_BUILDS,
    TABLES,
    Star,
    resolve_star_store,
    star_join,
)

# Tracks the names of delivered files appended to a star schema. Stored alongside its five tables.
LOADED_FILES_TABLE = "loaded_files"

_REJECTED, _COMPLETE = "_REJECTED", "_COMPLETE"


class InvalidStarError(RuntimeError):
    """Raised when the fact table fails row count or referential integrity checks."""


class StarBuild:
    """A single build of the star schema, invisible to readers of the store until it is published.

    Each table is a stage, tracked by its success marker. With ``resume``, the latest build is resumed
    if it has the same input files and was neither completed nor rejected: committed tables and their ids
    are kept, and partially written tables are rewritten.
    """

    def __init__(
        self,
        store: Store,
        raw: DataFrame,
        resume: bool = False,
        name: str = STAR_BUILDS,
    ):
        source_marker = (
            "_SOURCE_"
            + hashlib.sha256("\n".join(sorted(raw.inputFiles())).encode()).hexdigest()
        )
        resumable = [
            build
            for build in store.versions(name)[-1:]
            if resume
            and build.is_marked(source_marker)
            and not build.is_marked(_COMPLETE)
            and not build.is_marked(_REJECTED)
        ]
        self._folder = resumable[0] if resumable else store.next_version(name)
        self._folder.mark(source_marker)
        self._raw = raw
        self._raw_rows: int | None = None
        self.tables = Store(store.spark, self._folder.path)
        self.star = Star.stored_in(self.tables)

    def run(self, report: Callable[[Star], object] | None = None) -> Star:
        """Run the remaining stages, then validate and publish the result. If given, ``report`` runs last."""
        if not self._folder.is_finished():
            self.store_dimensions()
            self.store_fact()
            self.validate()
            self.publish()
        if report:
            report(self.star)
        self._folder.mark(_COMPLETE)
        return self.star

    def store_dimensions(self) -> Star:
        """Write any missing dimensions. A single scan finds their distinct keys and counts the raw rows."""
        if all(map(self._has, DIMENSIONS)):
            return self.star
        natural_keys = (
            dimensions.HOSPITAL_KEY,
            dimensions.MEASURE_KEY,
            dimensions.SURVEY_KEY,
        )
        with Scratch(self.tables.spark) as scratch:
            (hospitals, measures, questions), self._raw_rows = get_distinct_keys(
                self._raw, natural_keys, scratch
            )
            run_concurrently(
                self.tables.spark,
                lambda: self._stage(
                    "hospital", lambda: self._placed_hospitals(hospitals)
                ),
                lambda: self._stage(
                    "measure", lambda: dimensions.dim_measure(measures)
                ),
                lambda: self._stage("survey", lambda: dimensions.dim_survey(questions)),
            )
        return self.star

    def store_fact(self) -> None:
        self._stage("fact", lambda: fact_survey(self._raw, self.star))

    def validate(self) -> None:
        """Raise ``InvalidStarError`` unless the fact and raw row counts match and all foreign keys resolve."""
        raw_count, (fact_count, resolved_count) = run_concurrently(
            self.tables.spark,
            self._count_raw_rows,
            partial(count_resolved, self.star, self.star.fact),
        )
        if not raw_count == fact_count == resolved_count:
            self._folder.mark(_REJECTED)
            raise InvalidStarError(
                f"The fact has {fact_count} rows for {raw_count} raw rows; {resolved_count} resolve"
            )

    def publish(self) -> None:
        """Make this build the current version for readers."""
        self._folder.mark_finished()

    def _count_raw_rows(self) -> int:
        """Return the raw row count, which is cached unless the dimensions were already written."""
        return self._raw.count() if self._raw_rows is None else self._raw_rows

    def _placed_hospitals(self, members: DataFrame) -> DataFrame:
        """Build the hospital dimension, also writing geography since the distinct hospitals cover every location."""
        hospitals = dimensions.assign_hospital_ids(members)
        self._stage("geography", lambda: dimensions.dim_geography(hospitals))
        return dimensions.resolve_hospital_geography(hospitals, self.star.geography)

    def _has(self, role: str) -> bool:
        return self.tables.exists(TABLES[role].name)

    def _stage(self, role: str, build_table: Callable[[], DataFrame]) -> None:
        if not self._has(role):
            self.tables.create(TABLES[role].name, build_table())


def count_resolved(star: Star, fact: DataFrame) -> tuple[int, int]:
    """Return the total fact row count and the number of rows whose four foreign keys all resolve."""

    def add_match_flags(df: DataFrame, *roles: str) -> DataFrame:
        return star_join(
            star,
            df,
            "left",
            **{role: [lit(True).alias(f"has_{role}")] for role in roles},
        )

    has_measure_and_survey = col("has_measure") & col("has_survey")
    has_hospital_and_geography = col("has_hospital") & col("has_geography")
    grouped = add_match_flags(fact, "measure", "survey").groupBy(
        "hospital_id", "country_id"
    )
    counts = grouped.agg(
        count("*").alias("rows"),
        count_if(has_measure_and_survey).alias("catalogued_rows"),
    )
    totals = F.sum("rows"), F.sum(
        when(has_hospital_and_geography, col("catalogued_rows"))
    )
    return tuple(
        add_match_flags(counts, "hospital", "geography")
        .agg(*map(zeroifnull, totals))
        .first()
    )


def publish_star(store: Store, star: Star) -> None:
    """Write all five tables of an existing star schema as a new build and publish it atomically."""
    build_dir = store.next_version(STAR_BUILDS)
    build_store = Store(store.spark, build_dir.path)
    writes = (
        partial(build_store.create, table.name, star.table(role))
        for role, table in TABLES.items()
    )
    run_concurrently(store.spark, *writes)
    if (previous_store := resolve_star_store(store)).exists(LOADED_FILES_TABLE):
        build_store.create(LOADED_FILES_TABLE, previous_store.scan(LOADED_FILES_TABLE))
    build_dir.mark_finished()
