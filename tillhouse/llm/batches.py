"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output columns in schema order, each an Arrow array, NumPy array or list.
Columns = Sequence[Sequence]

_ROW_OVERHEAD_BYTES = 32


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int = 1 << 20,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block of consecutive rows in ``df`` and return the rows it yields.

    A block holds about ``block_bytes`` of the ``sized_by`` column, or more if its last row is
    large. Each task has its own copy of ``func``, so it can keep state between blocks.
    """
    to_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[sized_by]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(column.type)
                else pc.binary_length
            )
            row_sizes = length_fn(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
            for start, end in split_by_size(row_sizes, block_bytes):
                yield from map(to_batch, func(batch[start:end]))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    to_batch = make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(key).applyInArrow(process_group, schema)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to an Arrow batch matching the Spark ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(data_type)
                if isinstance(column, pa.Array)
                else pa.array(column, data_type)
            )
            for column, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batch


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that each total under ``limit``, excluding their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into its values and the offsets that delimit each list."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]
