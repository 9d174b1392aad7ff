"""Column validation and schema alignment helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from the DataFrame."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def alter_columns(
    df: DataFrame, add: Mapping[str, DataType] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Drop columns, then add typed null columns. A column in both ``add`` and ``drop`` is reset to null."""
    return df.drop(*drop).withColumns(
        {name: lit(None).cast(data_type) for name, data_type in (add or {}).items()}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name, filling missing columns with null."""
    if unknown := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"Columns not in the table: {', '.join(unknown)}")
    return df.to(schema)


def split_list(text: str) -> list[str]:
    """Split a comma-separated option, ignoring commas inside parentheses, as in ``round(x, 2)``."""
    items = []
    for part in text.split(","):
        if items and items[-1].count("(") > items[-1].count(")"):
            items[-1] += f",{part}"
        else:
            items.append(part)
    return [item.strip() for item in items]
