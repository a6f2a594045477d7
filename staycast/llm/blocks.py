"""Run vectorized kernels over whole texts in small blocks of rows, so task memory does not grow with input size.

Blocks use a flat layout: a single array of all their bytes, characters or words, and an `offsets` array holding the
start of each row followed by the total length.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BLOCK_BYTES = 2**20
BATCH_BYTES = 4 * BLOCK_BYTES
ROW_OVERHEAD_BYTES = 256

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


class TaskLocalCacheMixin:
    """Excludes a kernel's cached properties from pickling, so each task builds its own native objects."""

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def map_blocks(kernel: Kernel, column: Column, result_type: str) -> Column:
    """Apply `kernel` to a non-null string or binary column. The kernel must return one result per row."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch):
                yield kernel(batch[block])

    _limit_arrow_batch_size(SparkSession.active())
    return apply_kernel(column)


def map_text_blocks(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over blocks of rows, sized by the byte length of the `text` column."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: function(
            batch[block] for batch in batches for block in block_slices(batch["text"])
        ),
        schema,
    )


def block_slices(values: pa.Array) -> list[slice]:
    """Return slices of consecutive rows of about `BLOCK_BYTES` each. A row is never split, regardless of length."""
    row_offsets = sizes_to_offsets(
        pc.binary_length(values).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )[:-1]
    block_starts = np.unique(row_offsets // BLOCK_BYTES, return_index=True)[1]
    return [
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(values)])
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of a string array."""
    encoded = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's items into one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(
    items: np.ndarray, offsets: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row's items to a double, summing by default. Empty rows yield 0."""
    results = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    results[nonempty_rows] = reducer.reduceat(
        items, offsets[nonempty_rows], dtype=np.float64
    )
    return results


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured. The setting is left in place as evaluation is lazy.

    Each task holds several off-heap copies of a batch, which take hundreds of MB at Spark's default size.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)
