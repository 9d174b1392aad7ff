"""Parse source strings into typed values. These expressions never fail on malformed input, even in ANSI mode."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    nanvl,
    octet_length,
    regexp_extract,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from wardscore.schemas import DOUBLE, NUMBER_TYPES

# Source sentinels for an unreported value and for a field that does not apply to the measure type.
NOT_AVAILABLE = "Not Available"
NOT_APPLICABLE = "Not Applicable"
SENTINELS = (NOT_AVAILABLE, NOT_APPLICABLE)

OnInvalid = Literal["null", "zero"]

_INTEGER_PATTERN = r"-?[0-9]{1,9}"
_FRACTION_PATTERN = r"(?:\.[0-9]+)?"
_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)(?:[0-9]{2}){1,2}\z"
_COORDINATES_PATTERN = rf"\( *({_INTEGER_PATTERN}{_FRACTION_PATTERN}) *, *({_INTEGER_PATTERN}{_FRACTION_PATTERN}) *\) *\z"


def is_available(text: Column) -> Column:
    """Return whether the value is neither null nor ``Not Available``, even if it cannot be parsed."""
    return text.isNotNull() & (text != NOT_AVAILABLE)


def sentinel_to_null(text: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """Replace missing-value sentinels with null."""
    return when(~text.isin(*sentinels), text)


def to_number(
    text: Column, data_type: DataType = DOUBLE, on_invalid: OnInvalid = "null"
) -> Column:
    """Parse a plain decimal number. Integer types do not accept a decimal point.

    With ``on_invalid="null"``, anything else (``27%``, ``1,204``, ``NaN``, a sentinel) becomes null. With ``"zero"``,
    the string is coerced as in loosely typed databases: to its numeric prefix, or 0 if it has none.
    """
    fraction_pattern = "" if isinstance(data_type, IntegralType) else _FRACTION_PATTERN
    if on_invalid == "null":
        # Most values are a sentinel, so short-circuit with a comparison, which is much cheaper than the regex.
        is_number = (text != NOT_APPLICABLE) & text.rlike(
            rf"\A *{_INTEGER_PATTERN}{fraction_pattern} *\z"
        )
        return when(is_number, text.try_cast(data_type))
    if on_invalid == "zero":
        numeric_prefix = regexp_extract(text, rf"\A *(-?[0-9]+{fraction_pattern})", 1)
        return (
            when(numeric_prefix == "", "0")
            .otherwise(numeric_prefix)
            .try_cast(data_type)
        )
    raise ValueError(f"on_invalid must be 'null' or 'zero', not {on_invalid!r}")


def raw_number(name: str, on_invalid: OnInvalid = "null") -> Column:
    """Parse one of the raw table's five numeric columns to its target type, preserving the column name."""
    return to_number(col(name), NUMBER_TYPES[name], on_invalid).alias(name)


def to_date(text: Column) -> Column:
    """Parse ``MM/dd/yyyy`` or ``MM/dd/yy`` (as 20yy). Other formats and invalid dates become null."""
    trimmed = trim(text)
    year = lpad(substring(trimmed, 7, 4), 4, "20")
    iso_date = concat_ws("-", year, substring(trimmed, 1, 2), substring(trimmed, 4, 2))
    return when(trimmed.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def raw_date(name: str) -> Column:
    """Parse one of the raw table's period columns as a date, preserving the column name."""
    return to_date(col(name)).alias(name)


def pad_zip(text: Column) -> Column:
    """Restore the leading zeros that a ZIP code loses when stored in a numeric column."""
    needs_padding = (octet_length(text) < 5) & text.rlike(r"\A[0-9]+\z")
    return when(needs_padding, lpad(text, 5, "0")).otherwise(text)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip all missing values."""
    return nanvl(value, lit(None).cast(DOUBLE))


def coordinates(location: Column) -> Column:
    """Extract a location's trailing ``(latitude, longitude)`` as a struct; null if missing, truncated or out of range."""
    latitude, longitude = (
        to_number(regexp_extract(location, _COORDINATES_PATTERN, group))
        for group in (1, 2)
    )
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return when(
        in_range, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )
