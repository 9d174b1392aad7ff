"""Incrementally load a delivery into the star schema, appending dimension and fact rows without changing existing ones."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wardscore import schemas
from wardscore.concurrency import run_concurrently
from wardscore.functions.parsing import pad_zip, raw_number
from wardscore.operators.distinct import get_distinct_keys
from wardscore.operators.joins import (
    hint_shuffle_hash_join,
    lookup,
    lookup_first,
    anti_join,
)
from wardscore.operators.ordering import add_surrogate_key
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store
from wardscore.sources.tables import create_local_dataframe
from wardscore.warehouse.build import (
    LOADED_FILES_TABLE,
    InvalidStarError,
    count_resolved,
)
from wardscore.warehouse.cleaning import standardize_keys
from wardscore.warehouse.dimensions import (
    HOSPITAL_KEY,
    MEASURE_KEY,
    GEOGRAPHY_KEY,
    SURVEY_KEY,
)
from wardscore.warehouse.star import (
    DIMENSIONS,
    STAR_BUILDS,
    TABLES,
    Star,
    resolve_star_store,
)

# Natural key of each dimension. Geography comes first because the hospital key includes its surrogate key.
_NATURAL_KEYS = {
    "geography": GEOGRAPHY_KEY,
    "hospital": ("country_id", "provider_id", "hospital_name", "location"),
    "measure": MEASURE_KEY,
    "survey": SURVEY_KEY,
}

# Keys to extract from the incoming rows.
_DELIVERED_KEYS = (("file_name",), HOSPITAL_KEY, MEASURE_KEY, SURVEY_KEY)


def append_delivery(
    source: Store, records: DataFrame, output: Store, scratch: Scratch
) -> tuple[Star, DataFrame]:
    """Publish the source star schema with the records appended, skipping files that were already loaded.

    Returns the star schema and its fact table. ``new_members`` counts the new dimension ids on each appended row,
    and is null on existing rows.

    When source and output are the same store, the new build reuses the previous build's fact files, so only the
    new fact rows are written. The records are scanned twice, for the dimensions and then for the fact table, so
    they should be backed by columnar storage.
    """
    star = Star.stored_in(source)
    star_store = resolve_star_store(source)
    fact_table = TABLES["fact"].name
    loaded_files = (
        star_store.scan(LOADED_FILES_TABLE)
        if star_store.exists(LOADED_FILES_TABLE)
        else records.select("file_name").limit(0)
    )
    new_records = anti_join(records, loaded_files, ["file_name"])
    # Pad ZIP codes first so hospital keys are unique. The few distinct period strings can be parsed as dates later.
    padded = new_records.withColumn("zip_code", pad_zip(col("zip_code")))
    (files, hospitals, measures, questions), n_rows = get_distinct_keys(
        padded, _DELIVERED_KEYS, scratch
    )
    existing_row_defaults = {"new_members": lit(None).cast(schemas.INT)}
    if n_rows == 0:
        return star, star.fact.withColumns(existing_row_defaults)

    build = output.next_version(STAR_BUILDS)
    build_store = Store(output.spark, build.path)
    updated_star = Star.stored_in(build_store)
    if source.root == output.root:
        build_store.share(fact_table, star_store)
        max_ids = _last_ids(star, star.fact)
    else:
        max_ids = _last_ids(star, _copy_fact(star, build_store))

    def load_dimension(role: str, members: DataFrame) -> None:
        build_store.create(
            DIMENSIONS[role].name,
            _with_new_members(star, role, members, max_ids[DIMENSIONS[role].key]),
        )

    def load_geography_and_hospitals() -> DataFrame:
        members = hospitals.withColumn("country_name", lit("USA"))
        for role in ("geography", "hospital"):
            load_dimension(role, members)
            members = scratch.materialize(
                _with_dimension_id(updated_star, role, members)
            )
        return members

    hospital_ids, *_ = run_concurrently(
        output.spark,
        load_geography_and_hospitals,
        partial(load_dimension, "measure", standardize_keys(measures)),
        partial(load_dimension, "survey", questions),
        lambda: build_store.create(LOADED_FILES_TABLE, loaded_files.union(files)),
    )
    existing_rows = build_store.scan(fact_table, TABLES["fact"].schema)
    fact_rows = standardize_keys(new_records).withColumns(
        {name: raw_number(name) for name in schemas.NUMBER_TYPES}
    )
    # Join survey and measure first so their long text columns are pruned before the only shuffle, the hospital join.
    for role in ("survey", "measure"):
        fact_rows = _with_dimension_id(updated_star, role, fact_rows)
    fact_rows = lookup(
        fact_rows,
        hint_shuffle_hash_join(hospital_ids),
        HOSPITAL_KEY,
        "left",
        null_safe=HOSPITAL_KEY,
    )
    build_store.append(fact_table, "delivery", fact_rows.to(TABLES["fact"].schema))
    appended_rows = output.spark.read.schema(TABLES["fact"].schema).parquet(
        *build_store.appended(fact_table)
    )
    if count_resolved(updated_star, appended_rows) != (n_rows, n_rows):
        raise InvalidStarError(
            f"The {n_rows} delivered rows do not each have one fact row whose ids resolve"
        )
    build.mark_finished()

    new_member_count = sum(
        (col(key) > max_id).cast(schemas.INT) for key, max_id in max_ids.items()
    )
    return updated_star, existing_rows.withColumns(existing_row_defaults).union(
        appended_rows.withColumn("new_members", new_member_count)
    )


def _copy_fact(star: Star, build_store: Store) -> DataFrame:
    """Copy the fact table and return one row with the maximum of each foreign key, observed during the write."""
    id_columns = schemas.FACT_IDS
    observation = Observation()
    build_store.create(
        TABLES["fact"].name,
        star.fact.observe(observation, *(F.max(key).alias(key) for key in id_columns)),
    )
    return create_local_dataframe(
        build_store.spark,
        [[observation.get[key] for key in id_columns]],
        star.fact.select(*id_columns).schema,
    )


def _last_ids(star: Star, fact_ids: DataFrame) -> dict[str, int]:
    """Return the maximum of each id across the fact and dimensions, so new ids never collide with orphaned keys."""
    ids = fact_ids
    for role in DIMENSIONS:
        ids = ids.unionByName(star.table(role), allowMissingColumns=True)
    return (
        ids.agg(*(zeroifnull(F.max(key)).alias(key) for key in schemas.FACT_IDS))
        .first()
        .asDict()
    )


def _with_new_members(star: Star, role: str, df: DataFrame, max_id: int) -> DataFrame:
    table = DIMENSIONS[role]
    existing_members = star.table(role)
    natural_key = _NATURAL_KEYS[role]
    new_members = anti_join(
        df.select(*table.natural_key).distinct(),
        existing_members,
        natural_key,
        null_safe=natural_key,
    )
    return existing_members.unionByName(
        add_surrogate_key(new_members, table.key, natural_key, after=max_id),
        allowMissingColumns=True,
    )


def _with_dimension_id(star: Star, role: str, df: DataFrame) -> DataFrame:
    return lookup_first(
        df,
        star.table(role),
        _NATURAL_KEYS[role],
        DIMENSIONS[role].key,
        null_safe=_NATURAL_KEYS[role],
    )
