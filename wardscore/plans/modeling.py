"""Jobs that build dimension and fact tables from the raw table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardscore import schemas
from wardscore.operators.columns import split_list
from wardscore.operators.joins import hint_shuffle_hash_join, lookup
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw
from wardscore.warehouse import catalogue, dimensions, facts
from wardscore.warehouse.build import StarBuild
from wardscore.warehouse.star import TABLES, Star, star_join


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the star schema, and return the fact table with one attribute per dimension."""
    star = StarBuild(Store(spark, output_dir), read_raw(spark, data_dir)).run()
    return _join_dimension_attributes(star.fact.select(*schemas.FACT.names), star)


def dim_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the geography dimension, with surrogate keys ordered by state, city and ZIP code."""
    return Store(spark, output_dir).create(
        "dim_geography", dimensions.dim_geography(read_raw(spark, data_dir))
    )


def dim_hospital(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hospital dimension, with a surrogate key and a foreign key to ``dim_geography``."""
    hospitals = dimensions.assign_hospital_ids(read_raw(spark, data_dir))
    geography = dimensions.dim_geography(hospitals)
    return Store(spark, output_dir).replace(
        "dim_hospital", dimensions.resolve_hospital_geography(hospitals, geography)
    )


def dim_measure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measure dimension, with surrogate keys ordered by measure code and reporting period."""
    return Store(spark, output_dir).replace(
        "dim_measure", dimensions.dim_measure(read_raw(spark, data_dir))
    )


def dim_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new (question, answer, star rating footnote) rows into the survey dimension, creating it if absent."""
    store = Store(spark, output_dir)
    existing = (
        store.scan("dim_survey", schemas.SURVEY) if store.exists("dim_survey") else None
    )
    return store.insert(
        "dim_survey",
        dimensions.dim_survey(read_raw(spark, data_dir), existing),
        schemas.SURVEY,
    )


def fact_survey_uncast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fact table of raw strings, so that sentinels and invalid values can be audited by dimension."""
    return _build_variant(
        "uncast",
        read_raw(spark, data_dir),
        Store(spark, output_dir),
        facts.fact_survey_uncast,
    )


def fact_survey_reported(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a typed fact table of only the rows that report a response rate. Dimensions are built from all rows."""
    return _build_variant(
        "reported",
        read_raw(spark, data_dir),
        Store(spark, output_dir),
        facts.fact_survey_reported,
    )


def fact_survey_coerced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    footnote_match: facts.FootnoteMatch = "null_safe",
) -> DataFrame:
    """Write a fact table with sentinels coerced to zero, to reconcile with results from a loosely typed database."""
    build_fact = partial(
        facts.fact_survey, footnote_match=footnote_match, on_invalid="zero"
    )
    return _build_variant(
        "coerced", read_raw(spark, data_dir), Store(spark, output_dir), build_fact
    )


def measure_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    answer_endings: str = catalogue.ANSWER_SUFFIXES,
    summary_codes: str = catalogue.SUMMARY_CODES,
) -> DataFrame:
    """Write each measure code's type, text and question. Answer suffixes and summary codes are comma-separated."""
    raw = read_raw(spark, data_dir)
    measures = catalogue.catalogue_measures(
        raw, split_list(answer_endings), split_list(summary_codes)
    )
    return Store(spark, output_dir).replace(catalogue.CATALOGUE_TABLE, measures)


def _build_variant(
    name: str,
    raw: DataFrame,
    store: Store,
    build_fact: Callable[[DataFrame, Star], DataFrame],
) -> DataFrame:
    """Overwrite ``star_variants/<name>``, a fact table with its own dimensions. The main star schema is unchanged."""
    build = StarBuild(store, raw, name=f"star_variants/{name}")
    star = build.store_dimensions()
    fact_rows = build_fact(raw, star)
    fact = build.tables.insert(TABLES["fact"].name, fact_rows, fact_rows.schema)
    build.publish()
    return _join_dimension_attributes(fact, star)


def _join_dimension_attributes(fact: DataFrame, star: Star) -> DataFrame:
    """Join one attribute from each dimension to the fact table.

    A newly built fact row has the same geography key as its hospital, so both large dimensions need only one shuffle.
    """
    join_keys = ["hospital_id", "country_id"]
    hospitals = star_join(star, star.hospital, geography=["state"]).select(
        *join_keys, "state", "provider_id"
    )
    enriched = lookup(fact, hint_shuffle_hash_join(hospitals), join_keys)
    return star_join(
        star, enriched, measure=["source_measure_id"], survey=["survey_question"]
    )
