"""Clean and standardize raw survey data."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from wardscore.functions.parsing import pad_zip, raw_date, raw_number, sentinel_to_null
from wardscore.schemas import NUMBER_TYPES, PERIOD, SURVEYS

# Scores based on fewer completed surveys than this are too noisy to publish.
MIN_SURVEYS = 100


def standardize_keys(raw: DataFrame) -> DataFrame:
    """Standardize any natural key columns present by padding ZIP codes and parsing period dates."""
    standardized_cols = {
        "zip_code": pad_zip(col("zip_code")),
        **{name: raw_date(name) for name in PERIOD},
    }
    return raw.withColumns(
        {
            name: column
            for name, column in standardized_cols.items()
            if name in raw.columns
        }
    )


def clean_rows(raw: DataFrame, min_surveys: int = MIN_SURVEYS) -> DataFrame:
    """Parse the numeric and date columns and add data quality flags.

    ``low_response`` is null if the survey count is unknown. ``has_invalid`` is true if a non-sentinel value
    could not be parsed as a valid number or date.
    """
    typed_cols = {name: raw_number(name) for name in NUMBER_TYPES} | {
        name: raw_date(name) for name in PERIOD
    }
    presence_flags = {
        f"_had_{name}": sentinel_to_null(col(name)).isNotNull() for name in typed_cols
    }
    cleaned_df = raw.withColumns(
        {**typed_cols, **presence_flags, "zip_code": pad_zip(col("zip_code"))}
    )
    return cleaned_df.select(
        *raw.columns,
        (col(SURVEYS) < min_surveys).alias("low_response"),
        reduce(or_, (col(f"_had_{name}") & isnull(name) for name in typed_cols)).alias(
            "has_invalid"
        ),
    )
