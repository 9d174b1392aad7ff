"""Load a delivery of survey CSV files line by line, so that a malformed line cannot corrupt the next record.

A delivery is a folder of files. A producer that writes in parallel may instead deliver a file as consecutive part
files in a ``file_name=<name>`` subfolder, where sorting the parts by path gives the original file order.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    from_csv,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wardscore import schemas
from wardscore.concurrency import run_concurrently
from wardscore.operators.joins import flag_match, lookup
from wardscore.sources.csv_files import CSV_OPTIONS, normalize_nulls
from wardscore.sources.scratch import Scratch, materialize
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE

HEADER = ",".join(schemas.CSV_HEADER_TO_COLUMN)
QUARANTINE_TABLE = "quarantine/rejected_lines"

_PARTITION_PATH_PATTERN = r"/file_name=([^/]+)/.*"
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zstd?)\z"
_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.RAW_COLUMNS) - 1}}}\z"
)


def read_delivery(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read a delivery's lines as a batch or stream, with each line's source path and input split."""
    line = col("value")
    return reader.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_size").alias("path_bytes"),
        (octet_length(line) + 1).alias("line_bytes"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def validate_delivery(
    delivery_df: DataFrame, scratch: Scratch, keep_fields: bool = False
) -> DataFrame:
    """Validate the lines from ``read_delivery``, returning the same columns as ``validate_archive``.

    Large files stay split across tasks. Only per-split summaries (length and whether the split starts with the header)
    are shuffled by file, then joined back to give each line its line number and its file's acceptance status.

    With ``keep_fields``, lines are parsed on the first read and the raw columns are retained alongside the text.
    The result of ``get_valid_records`` can then be reused without being materialized or parsed again.
    """
    lines = delivery_df.withColumns(
        {"position": monotonically_increasing_id(), "flaw": _line_error()}
    )
    if keep_fields:
        lines = _parse_fields(lines, when(isnull("flaw"), col("line_text")))
    lines = scratch.materialize(lines)
    split_stats = lines.groupBy("path", "path_bytes", "split_start").agg(
        count("*").alias("lines"),
        F.sum("line_bytes").alias("bytes"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        min_by(col("flaw").eqNullSafe("repeated_header"), "position").alias(
            "starts_with_header"
        ),
    )
    file_path = regexp_replace("path", _PARTITION_PATH_PATTERN, "/file_name=$1")
    file_window = Window.partitionBy(file_path).orderBy("path", "split_start")
    # The reader silently strips a byte-order mark (BOM). The line lengths then total three bytes less than the file
    # size, or two if the last line has no trailing newline.
    skipped_bytes = col("path_bytes") - F.sum("bytes").over(
        Window.partitionBy(file_path, "path")
    )
    has_bom = (
        skipped_bytes.isin(2, 3)
        & (col("split_start") == 0)
        & ~col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    split_offsets = split_stats.withColumn(
        "marked_position", when(has_bom, col("first_position"))
    ).select(
        "path",
        "split_start",
        _extract_file_name(col("path")).alias("file_name"),
        (F.sum("lines").over(file_window) - col("last_position")).alias("shift"),
        first(col("starts_with_header") & isnull("marked_position"))
        .over(file_window)
        .alias("accepted"),
        "marked_position",
    )
    bom_metrics = Observation()
    has_inner_bom = col("accepted") & isnotnull("marked_position")
    split_offsets = scratch.materialize(
        split_offsets.observe(bom_metrics, count_if(has_inner_bom).alias("inner"))
    )
    joined_df = lookup(lines, split_offsets, ["path", "split_start"])
    is_bom_line = col("position") == col("marked_position")
    restored_df = joined_df.withColumn(
        "line_text",
        concat(when(is_bom_line, _BYTE_ORDER_MARK).otherwise(""), "line_text"),
    )
    # A BOM invalidates its file unless it starts a later part file. Only then must a line be revalidated and reparsed.
    if bom_metrics.get["inner"]:
        line_error = when(is_bom_line, _line_error()).otherwise(col("flaw"))
        restored_df = restored_df.withColumn("flaw", line_error).drop(
            *schemas.RAW_COLUMNS
        )
    return _with_rejection_reason(
        restored_df.withColumn("line_no", col("position") + col("shift"))
    )


def validate_archive(lines: DataFrame) -> DataFrame:
    """Validate numbered lines, adding a file-level ``accepted`` flag and each line's rejection ``reason``, if any."""
    valid_headers = lines.filter((col("line_no") == 1) & (col("line_text") == HEADER))
    accepted_files = materialize(valid_headers.select("file_name"))
    return _with_rejection_reason(
        flag_match(lines, accepted_files, ["file_name"], "accepted").withColumn(
            "flaw", _line_error()
        )
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their file name, line number and rejection reason."""
    return validated_df.filter(isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line_text"
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as parsed records: ``file_name`` and the 23 raw string columns."""
    valid_df = validated_df.filter(isnull("reason") & (col("line_no") != 1))
    parsed_df = (
        valid_df
        if _get_present_raw_columns(valid_df)
        else _parse_fields(valid_df, col("line_text"))
    )
    return parsed_df.select("file_name", *schemas.RAW_COLUMNS)


def load_delivery(input_dir: str, store: Store) -> DataFrame:
    """Replace the raw table with the delivery's valid records, quarantine rejected lines, and return the raw table."""
    with Scratch(store.spark) as scratch:
        validated_df = validate_delivery(
            read_delivery(store.spark.read, input_dir), scratch
        )
        raw_df, _ = run_concurrently(
            store.spark,
            lambda: store.replace(
                RAW_TABLE, get_valid_records(validated_df).drop("file_name")
            ),
            lambda: store.replace(QUARANTINE_TABLE, get_rejected_lines(validated_df)),
        )
    return raw_df


def _line_error() -> Column:
    """Return the line-level error code, or null if the line is a well-formed record."""
    text = col("line_text")
    return (
        when(text == HEADER, "repeated_header")
        .when(text.rlike(_COMPLETE_RECORD_PATTERN), None)
        .when(trim(text) == "", "blank")
        .when(~text.rlike(_WELL_FORMED_LINE_PATTERN), "bad_quoting")
        .otherwise("field_count")
    )


def _parse_fields(lines: DataFrame, text: Column) -> DataFrame:
    fields = from_csv(text, schemas.RAW.toDDL(), {**CSV_OPTIONS, "lineSep": "\n"})
    return normalize_nulls(
        lines.withColumn("fields", fields).select(*lines.columns, "fields.*")
    )


def _get_present_raw_columns(lines: DataFrame) -> list[str]:
    return [name for name in schemas.RAW_COLUMNS if name in lines.columns]


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    reason = when(~col("accepted"), "bad_header").when(col("line_no") != 1, col("flaw"))
    return lines.select(
        "file_name",
        "line_no",
        "line_text",
        "accepted",
        reason.alias("reason"),
        *_get_present_raw_columns(lines),
    )


def _extract_file_name(path: Column) -> Column:
    """Extract the file name from a URI-encoded path. Partition values are double-encoded, so decode them twice."""
    partition_value = regexp_extract(path, _PARTITION_PATH_PATTERN, 1)
    name = when(partition_value != "", _url_decode(partition_value)).otherwise(
        substring_index(path, "/", -1)
    )
    return _url_decode(name)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
