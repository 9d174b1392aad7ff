"""Build the four dimensions from distinct raw values, assigning surrogate keys from 1 in natural key order.

Key comparisons are exact and null-safe, so every raw row matches exactly one member of each dimension. Ids are
deterministic for a given set of members, regardless of input order or partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from wardscore import schemas
from wardscore.operators.columns import conform_to_schema
from wardscore.operators.joins import lookup, anti_join
from wardscore.operators.ordering import add_surrogate_key
from wardscore.warehouse.cleaning import standardize_keys

GEOGRAPHY_KEY = ("state", "city", "zip_code")
HOSPITAL_KEY = ("provider_id", "hospital_name", "location", *GEOGRAPHY_KEY)
MEASURE_KEY = ("source_measure_id", *schemas.PERIOD)
SURVEY_KEY = ("survey_question", "answer_description", schemas.STAR_FOOTNOTE)


def dim_geography(raw: DataFrame, country: str = "USA") -> DataFrame:
    """Return one row per state, city and padded ZIP code."""
    geography = _assign_surrogate_keys(raw, "country_id", GEOGRAPHY_KEY)
    return conform_to_schema(
        geography.withColumn("country_name", lit(country)), schemas.GEOGRAPHY
    )


def dim_hospital(raw: DataFrame, geography: DataFrame) -> DataFrame:
    """Return one row per provider id, name, location and geography. A renamed or relocated hospital has several rows."""
    return resolve_hospital_geography(assign_hospital_ids(raw), geography)


def assign_hospital_ids(raw: DataFrame) -> DataFrame:
    """Assign hospital surrogate keys. This step of ``dim_hospital`` does not depend on the geography dimension."""
    return _assign_surrogate_keys(raw, "hospital_id", HOSPITAL_KEY)


def resolve_hospital_geography(hospitals: DataFrame, geography: DataFrame) -> DataFrame:
    """Replace state and ZIP code with the geography foreign key. The hospitals must already have ids."""
    joined_df = lookup(hospitals, geography, GEOGRAPHY_KEY, null_safe=GEOGRAPHY_KEY)
    return conform_to_schema(
        joined_df.select(*schemas.HOSPITAL.names), schemas.HOSPITAL
    )


def dim_measure(raw: DataFrame) -> DataFrame:
    """Return one row per measure code and reporting period, regardless of the source date format."""
    raw_keys = raw.select(*MEASURE_KEY).distinct()
    return conform_to_schema(
        _assign_surrogate_keys(raw_keys, "measure_id", MEASURE_KEY), schemas.MEASURE
    )


def dim_survey(raw: DataFrame, existing_dim: DataFrame | None = None) -> DataFrame:
    """Return one row per question, answer and star-rating footnote, excluding any already in ``existing_dim``."""
    return conform_to_schema(
        _assign_surrogate_keys(raw, "survey_id", SURVEY_KEY, existing_dim),
        schemas.SURVEY,
    )


def get_max_id(dimension: DataFrame, surrogate_key: str) -> int:
    """Return the largest id in a dimension, or 0 if it is empty."""
    return dimension.agg(zeroifnull(F.max(surrogate_key))).first()[0]


def _assign_surrogate_keys(
    raw: DataFrame,
    surrogate_key: str,
    natural_key: tuple[str, ...],
    existing_dim: DataFrame | None = None,
) -> DataFrame:
    members = standardize_keys(raw).select(*natural_key).distinct()
    if existing_dim is None:
        return add_surrogate_key(members, surrogate_key, natural_key)
    new_members = anti_join(members, existing_dim, natural_key, null_safe=natural_key)
    return add_surrogate_key(
        new_members,
        surrogate_key,
        natural_key,
        after=get_max_id(existing_dim, surrogate_key),
    )
