"""Utilities for applying Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.scratch import distribute_package

CHUNK_BYTES = 8 * 1024 * 1024


def get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value, followed by the end offset of the last."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` without splitting values. An oversized value gets its own slice."""
    if not len(values):
        return
    element_bytes = (
        values.type.value_type.byte_width if pa.types.is_nested(values.type) else 1
    )
    byte_offsets = get_value_offsets(values) * element_bytes
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + chunk_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array. Row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_bytes(texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of a string or binary array."""
        offsets = get_value_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = np.diff(self.offsets) > 0
        totals = np.zeros(len(non_empty), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        byte_offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to each chunk of ``input_col``.

    The input column must be non-null. It is the only column sent from the JVM to the Python workers.
    """
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    column_names = schema.names

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch):
                yield pa.StructArray.from_arrays(
                    compute(batch[chunk_slice]), column_names
                )

    # Expand the struct with a generator so that a downstream filter does not re-evaluate the UDF.
    return df.drop(*column_names).select("*", F.inline(F.array(compute_udf(input_col))))
