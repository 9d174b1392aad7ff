"""Apply NumPy and Arrow functions to a column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], Sequence]


def derive_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    func: BatchFunction,
    drop: Sequence[str] = (),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to each batch of ``input_col``.

    ``func`` must return one value per input row for each new column. New columns replace existing columns of the
    same name. Columns in ``drop`` are dropped before rows are sent to the Python workers.
    """
    added_schema = StructType.fromDDL(output_ddl)
    input_df = df.select("*", input_col.alias(uuid4().hex)).drop(
        *added_schema.names, *drop
    )
    # Use positional names so that the Arrow round trip works with any input column names.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType(renamed_df.schema.fields[:-1] + added_schema.fields)
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, limit):
            *passthrough_columns, values = batch.columns
            yield pa.record_batch(
                passthrough_columns + _cast_columns(func(values), arrow_types),
                schema.names,
            )

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *input_df.columns[:-1], *added_schema.names
    )


def aggregate_batches(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    func: BatchFunction,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Partially aggregate each batch of ``input_col`` with ``func``, which may produce any number of rows."""
    schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, limit):
            yield pa.record_batch(
                _cast_columns(func(batch.column(0)), arrow_types), schema.names
            )

    return df.select(input_col.alias("source")).mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def substitute(indices: pa.ListArray, lookup_table: pa.ListArray) -> pa.ListArray:
    """Replace each index with the corresponding list in ``lookup_table``, flattening the result within each row."""
    replacements = lookup_table.take(indices.flatten())
    row_offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(
        replacements.offsets.take(row_offsets), replacements.values
    )


def unpack_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null string or binary values into offsets and a flat array of ``dtype`` items."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // items.itemsize, items


def pack_binary(offsets: np.ndarray, items: np.ndarray) -> pa.Array:
    """Pack offsets and items into an Arrow binary array; the inverse of ``unpack_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _cast_columns(
    columns: Sequence, arrow_types: Sequence[pa.DataType]
) -> list[pa.Array]:
    return [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, arrow_types, strict=True)
    ]


def _slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each slice's last column exceeds ``limit`` bytes by at most one value."""
    for batch in batches:
        values = batch.columns[-1]
        if pa.types.is_list(values.type):
            sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
                values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
