"""Read and write CSV files exchanged with other tools. Quotes are escaped by doubling; backslashes are literal."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, regexp_replace, when
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from wardscore import schemas
from wardscore.functions.parsing import nan_to_null, pad_zip
from wardscore.operators.columns import require_columns

CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values that represent null in a delivery, whether quoted or not.
NULL_VALUES = ("", "NULL")

# Multiline CSV files are not splittable, so cap the size of each part file.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new folder of CSV part files, each with a header. Nulls and empty strings both become empty fields.

    Readers detect the ``compression`` codec, such as ``gzip``, from the file extension.
    """
    writer = df.write.options(
        **CSV_OPTIONS,
        header=True,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    writer.csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match the schema."""
    reader = spark.read.options(
        **CSV_OPTIONS, header=True, lineSep="\n", multiLine=True
    )
    return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace the ``NULL_VALUES`` placeholders with null in the raw columns."""
    return df.withColumns(
        {
            name: when(~col(name).isin(*NULL_VALUES), col(name))
            for name in schemas.RAW_COLUMNS
        }
    )


def read_survey_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read trusted survey files as raw rows, failing on a header mismatch or a malformed record.

    ``multi_line`` allows line breaks inside values but limits parallelism to one task per file. For deliveries that
    may be corrupt, use ``wardscore.sources.deliveries`` instead, which quarantines invalid lines.
    """
    header_schema = schemas.schema_of(
        **dict.fromkeys(schemas.CSV_HEADER_TO_COLUMN, schemas.TEXT)
    )
    reader = spark.read.options(**CSV_OPTIONS, header=True, multiLine=multi_line)
    records = reader.csv(path, header_schema, enforceSchema=False, mode="FAILFAST")
    return normalize_nulls(records.toDF(*schemas.RAW_COLUMNS))


def read_scores_csv(
    spark: SparkSession,
    path: str,
    scores: Sequence[str] = schemas.SCORES,
    multi_line: bool = False,
) -> DataFrame:
    """Read a scorecard or correlation matrix, taking column names from the header and inferring their types.

    Headers such as ``Overall Score`` or ``ZipCode`` are converted to snake case. Names, states and ZIP codes remain
    strings even if they look numeric. Raises ``ValueError`` if a score column is missing or non-numeric, or if a
    hospital ID is not an integer. ``multi_line`` allows line breaks inside values but limits parallelism to one
    task per file.
    """
    options = {**CSV_OPTIONS, "header": True, "multiLine": multi_line}
    inferred_df = spark.read.options(**options).csv(path, inferSchema=True)
    inferred_df = inferred_df.toDF(*map(_to_snake_case, inferred_df.columns))
    _validate_numeric_columns(inferred_df, scores)

    # Read IDs as strings too, since long IDs would lose precision as doubles.
    overrides = {
        name: StructField(name, schemas.TEXT)
        for name in ("hospital_id", "hospital_name", "state", "zip_code")
    }
    schema = StructType(
        [overrides.get(field.name, field) for field in inferred_df.schema]
    )
    df = spark.read.options(**options).csv(path, schema, mode="FAILFAST")
    conversions = {
        score: nan_to_null(col(score).cast(schemas.DOUBLE)) for score in scores
    }
    if "zip_code" in df.columns:
        conversions["zip_code"] = pad_zip(col("zip_code"))
    if "hospital_id" in df.columns:
        conversions["hospital_id"] = regexp_replace(
            "hospital_id", r"\.0* *\z", ""
        ).try_cast(schemas.LONG)
        invalid_df = df.filter(
            isnotnull("hospital_id") & conversions["hospital_id"].isNull()
        )
        if not isinstance(
            inferred_df.schema["hospital_id"].dataType, IntegralType
        ) and (bad_row := invalid_df.first()):
            raise ValueError(
                f"hospital_id must be a whole number, not {bad_row.hospital_id!r}"
            )
    return df.withColumns(conversions)


def _to_snake_case(heading: str) -> str:
    return re.sub(r" +|(?<=[a-z])(?=[A-Z])", "_", heading.strip()).lower()


def _validate_numeric_columns(df: DataFrame, columns: Sequence[str]) -> None:
    require_columns(df, columns)
    # An all-null column is also inferred as string, but is valid.
    non_numeric_cols = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric_cols:
        non_null_counts = df.agg(
            *(count(name).alias(name) for name in non_numeric_cols)
        ).first()
        if invalid_cols := [name for name in non_numeric_cols if non_null_counts[name]]:
            raise ValueError(f"Columns must be numeric: {', '.join(invalid_cols)}")
