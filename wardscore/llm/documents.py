"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)


def sanitize_text(column_name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def row_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. As a struct, it is never null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def wrap_in_struct(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select the keys and a ``row`` struct of all columns, to avoid name collisions with intermediate columns."""
    return docs.select(*keys, struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the operator's output rows and texts with the original columns, recomputing ``n_chars`` if present."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    rewritten = operator(docs.select("doc_id", "text", metadata))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(row.alias("row")).select("row.*")
