"""Deterministically shuffle documents into shards, with each position computable from the row number."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.numbering import assign_row_numbers
from tillcast.sources.scratch import distribute_package

DEFAULT_NUM_SHARDS = 8
SEED = 42
FEISTEL_ROUNDS = 8

# SplitMix64 constants: the increment and the (shift, multiplier) pairs.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)`` that needs no lookup table, so a data loader can compute it too.

    A balanced Feistel network permutes the integers below the next power of four. Out-of-range results are
    fed back through the network until they are in range (cycle walking), in fewer than four passes on average.
    """

    size: int
    seed: int = SEED

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        increments = np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * np.uint64(
            GOLDEN_GAMMA
        )
        return _mix(increments + np.uint64(self.seed % 2**64))

    def _walk(self, inputs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"only the numbers from 0 to {self.size - 1} can be permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (_mix(right ^ key) & mask)
        # Undo the last swap so that running the network with reversed keys inverts it.
        return (right << half_bits) | left


def assign_shards(
    docs: DataFrame, shards: int = DEFAULT_NUM_SHARDS, seed: int = SEED
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows are numbered in ``doc_id`` order, and row ``n`` maps to position ``Permutation(num_rows, seed).forward(n)``,
    which equals ``slot * shards + shard``. Shard sizes therefore differ by at most one row, and assignments
    are independent of input partitioning. Null ids sort first, ties on id are broken by a hash of the text,
    and each duplicate row gets its own position. Texts pass through unchanged, including null and long
    ones. Empty input produces empty output.
    """
    if shards < 1:
        raise InputError("there must be at least one shard")
    numbered, num_rows = assign_row_numbers(
        docs.drop("shard", "slot"), [F.col("doc_id"), F.xxhash64("text")]
    )
    permutation = Permutation(num_rows, seed)
    distribute_package(docs.sparkSession)

    @F.arrow_udf("long")
    def permute_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for row_numbers in batches:
            yield pa.array(permutation.forward(row_numbers.to_numpy()))

    position = F.col("position")
    return numbered.withColumn("position", permute_row_numbers("number")).select(
        "row.*",
        (position % shards).cast("int").alias("shard"),
        F.call_function("div", position, F.lit(shards)).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet dataset partitioned by shard. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
