"""Jobs that update existing tables.

Each job writes a new version of the table it modifies, under the same name. When ``output_dir`` equals
``data_dir``, downstream jobs therefore read the updated table. Audit columns on fact rows (``old_rate`` or
``origin``) are returned but not persisted, so reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from wardscore import schemas
from wardscore.concurrency import run_concurrently
from wardscore.operators.updates import enrich_dim_avg, enrich_dim_first
from wardscore.schemas import BACKFILLED_RATE
from wardscore.sources import deliveries
from wardscore.sources.scratch import Scratch, materialize
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE, read_raw, read_updates, record_metrics
from wardscore.warehouse import (
    backfills,
    corrections,
    dimensions,
    duplicates,
    identity,
    loading,
    matching,
    merges,
    repairs,
)
from wardscore.warehouse.build import publish_star
from wardscore.warehouse.star import (
    STAR_BUILDS,
    TABLES,
    Star,
    read_star,
    replace_star_table,
    resolve_star_store,
    star_join,
)


def append_new_hospitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new hospitals from the raw table to the dimension, preserving existing ids.

    If the output directory lacks the dimension, it is copied there first. ``stored_id`` is null on the new rows.
    """
    star = read_star(spark, data_dir)
    store = resolve_star_store(Store(spark, output_dir))
    table = TABLES["hospital"]
    existing = (
        store.scan(table.name, table.schema)
        if store.exists(table.name)
        else store.create(table.name, star.hospital)
    )
    max_id = dimensions.get_max_id(existing, table.key)
    new_rows = merges.build_new_hospital_rows(
        Star.of(hospital=existing, geography=star.geography),
        read_raw(spark, data_dir),
        max_id,
    )
    stored_id = when(col("hospital_id") <= max_id, col("hospital_id")).alias(
        "stored_id"
    )
    return store.insert(table.name, new_rows, table.schema).select(
        "hospital_id", stored_id, *table.schema.names[1:]
    )


def append_delivery_to_star(
    spark: SparkSession, data_dir: str, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a directory of CSV files to the star schema, and return the full fact table with dimension attributes.

    Existing ids are preserved, invalid lines are quarantined, and previously loaded file names are skipped. If the
    output directory already has a built star schema, the data is appended to that one.
    """
    store = Store(spark, output_dir)
    source = store if store.exists(STAR_BUILDS) else Store(spark, data_dir)
    with Scratch(spark) as scratch:
        delivery = deliveries.read_delivery(spark.read, delivery_dir)
        validated = deliveries.validate_delivery(delivery, scratch, keep_fields=True)
        store.replace(
            deliveries.QUARANTINE_TABLE, deliveries.get_rejected_lines(validated)
        )
        star, fact = loading.append_delivery(
            source, deliveries.get_valid_records(validated), store, scratch
        )
    projected = fact.select(*schemas.FACT_IDS, *schemas.NUMBER_TYPES, "new_members")
    enriched = star_join(
        star, projected, "left", geography=["state"], hospital=["provider_id"]
    )
    return star_join(
        star,
        enriched,
        "left",
        measure=["source_measure_id"],
        survey=["survey_question"],
    )


def repair_fact_grain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphan fact rows, replace spurious zeros with nulls and deduplicate by hospital and measure."""
    star = read_star(spark, data_dir)
    store = Store(spark, output_dir)
    flagged = repairs.with_orphan_reason(star)
    repaired, orphans = run_concurrently(
        spark,
        lambda: _store_fact(
            materialize(repairs.deduplicate_fact(flagged.filter(isnull("reason")))),
            store,
        ),
        lambda: store.replace(
            "quarantine/orphan_facts", flagged.filter(isnotnull("reason"))
        ),
    )
    output_count, valid_count = repaired.agg(
        count("*"), zeroifnull(F.sum("source_rows"))
    ).first()
    metrics = {
        "read": star.fact.count(),
        "quarantined": orphans.count(),
        "merged_away": valid_count - output_count,
        "kept": output_count,
    }
    record_metrics(store, "fact_grain_repair", metrics)
    return repaired.select(
        *schemas.FACT_IDS, *schemas.NUMBER_TYPES, "source_rows", "has_conflict"
    )


def merge_stored_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw results into the fact table by hospital and measure, and quarantine rows where either is unknown."""
    star = read_star(spark, data_dir)
    raw = read_raw(spark, data_dir)
    store = Store(spark, output_dir)
    merged, _ = run_concurrently(
        spark,
        lambda: _store_fact(merges.merge_results(star, raw), store),
        lambda: store.replace(
            "quarantine/unplaceable_rows", merges.find_unmatched_rows(star, raw)
        ),
    )
    return merged.drop(BACKFILLED_RATE)


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, publish the resulting star schema and return the retired ids."""
    deduplicated = duplicates.deduplicate(read_star(spark, data_dir))
    publish_star(Store(spark, output_dir), deduplicated.star)
    return deduplicated.retired


def merge_survey_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the raw table, keeping the latest submission. Quarantine updates without a key."""
    updates = read_updates(spark, data_dir)
    store = Store(spark, output_dir)
    raw = Store(spark, data_dir).scan(RAW_TABLE, corrections.MERGED_RAW)
    merged, _ = run_concurrently(
        spark,
        lambda: store.replace(RAW_TABLE, corrections.apply_updates(raw, updates)),
        lambda: store.replace(
            corrections.IGNORED_UPDATES_TABLE,
            updates.filter(~corrections.is_valid_update()),
        ),
    )
    return merged.drop("submitted_at")


def repair_response_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all backfilled rates in the fact table, and return the number of changed rows per hospital."""
    store = Store(spark, output_dir)
    rate = col(BACKFILLED_RATE)
    backfilled = backfills.refill_rates(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )
    repaired = _store_fact(backfilled, store)
    metrics = repaired.agg(
        count("*").alias("total_rows"),
        count(rate).alias("filled_rows"),
        F.min(rate).alias("min_value"),
        F.max(rate).alias("max_value"),
    )
    record_metrics(store, "response_rate_repair", metrics.first().asDict())
    return repaired.groupBy("hospital_id").agg(
        count("*").alias("fact_rows"),
        F.min(rate).alias(BACKFILLED_RATE),
        count_if(~rate.eqNullSafe(col("old_rate"))).alias("changed_rows"),
    )


def backfill_via_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null rates in the fact table from raw rows that match on all four dimensions."""
    fact = backfills.fill_rates_via_dimensions(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )
    return _store_backfill(fact, Store(spark, output_dir))


def backfill_null_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null rates in the fact table with the provider's minimum raw rate, joining on numeric provider id."""
    fact = backfills.fill_missing_rates(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )
    return _store_backfill(fact, Store(spark, output_dir))


def overwrite_matched_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite rates in the fact table wherever the raw table has a rate with an exact provider id match."""
    fact = backfills.overwrite_rates(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )
    return _store_backfill(fact, Store(spark, output_dir))


def measure_first_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each measure's rate to the minimum backfilled rate of its fact rows, or to null if there is none."""
    star = read_star(spark, data_dir)
    measures = enrich_dim_first(star.measure, star.fact, "measure_id", BACKFILLED_RATE)
    return replace_star_table(Store(spark, output_dir), "measure", measures)


def measure_mean_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each measure's rate to the mean backfilled rate of its fact rows. Measures with none are unchanged."""
    star = read_star(spark, data_dir)
    measures = enrich_dim_avg(star.measure, star.fact, "measure_id", BACKFILLED_RATE)
    return replace_star_table(Store(spark, output_dir), "measure", measures)


def hospital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's name and address history with effective dates."""
    return identity.build_name_and_address_history(read_raw(spark, data_dir))


def hospital_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider ids that are linked, directly or transitively, by a shared phone number or name."""
    return identity.resolve_provider_identities(read_raw(spark, data_dir))


def fuzzy_hospital_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing hospital for each raw hospital with no exact match, before it is appended as new."""
    return matching.match_unknown_hospitals(
        read_star(spark, data_dir), read_raw(spark, data_dir)
    )


def _store_fact(fact_with_audit: DataFrame, store: Store) -> DataFrame:
    """Write only the fact schema's columns. The returned input stays valid because its source version is immutable."""
    replace_star_table(
        store, "fact", fact_with_audit.select(*TABLES["fact"].schema.names)
    )
    return fact_with_audit


def _store_backfill(fact: DataFrame, store: Store) -> DataFrame:
    """Write the full fact table, and return each row's ids with its old and new rate."""
    return _store_fact(fact, store).select(
        *schemas.FACT_IDS, "old_rate", BACKFILLED_RATE
    )
