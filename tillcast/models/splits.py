"""Task-level tree training: build histograms by node and bin, and find the best splits from merged histograms."""

import gc
import math
import socket
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from itertools import batched, pairwise, product
from typing import NamedTuple

import numpy as np

# Relative tolerance below which a difference between means is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12

# Each tree randomly assigns every row to one of this many sampling buckets.
SAMPLING_BUCKETS = 2**16

# Bootstrap weight of each sampling bucket, following a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    _POISSON_CDF, (np.arange(SAMPLING_BUCKETS) + 0.5) / SAMPLING_BUCKETS
).astype(np.uint8)
_ZERO_WEIGHT_BUCKETS = int(np.count_nonzero(_BOOTSTRAP_WEIGHTS == 0))

# Columns are packed into one code as long as their bin indices fit into this many bits.
CODE_BITS = 11

# Number of blocks routed through a tree per batch, and number of rows added to a histogram per chunk.
BATCH_BLOCKS = 4
ADDED_ROWS = 2**14

# Up to this depth, trees have few enough nodes to keep one row bitset per node, even if rows reach every node.
BITSET_DEPTH = 6

# Maximum number of splits whose right-side row bitsets are cached.
MAX_CACHED_BITSETS = 2**10

# The split search processes about this many bins at a time, so that they fit in the CPU cache.
SPLIT_SEARCH_BINS = 2**14

_LOW_LATENCY_TCP_OPTIONS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]


@cache
def _init_worker() -> list[socket.socket]:
    """Tune memory management once per Python worker and return the worker's sockets.

    The worker runs garbage collection after each task, which takes longer than building a histogram unless the
    imported objects are frozen. Freeing one large array also makes the allocator reuse the memory of smaller ones.
    """
    gc.collect()
    connections = [obj for obj in gc.get_objects() if type(obj) is socket.socket]
    gc.freeze()
    np.empty(2**24, np.uint8)
    return connections


def prepare_worker() -> None:
    """Reduce a Python worker's latency for short tasks.

    By default, TCP buffers the end of a task's input and output until a delayed ACK arrives, about 40 ms later.
    The OS re-enables delayed ACKs whenever the worker replies, so every task must set the socket options again.
    """
    for connection, option in product(_init_worker(), _LOW_LATENCY_TCP_OPTIONS):
        with suppress(OSError):
            connection.setsockopt(socket.IPPROTO_TCP, option, 1)


class BinPacker:
    """Bit-packs the bin indices of several columns into one code, so a single histogram update covers them all."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = sizes
        self.bits = [(size - 1).bit_length() for size in sizes]
        self.groups = []
        group_bits = []
        fields = [None] * len(sizes)
        for column in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            bits = self.bits[column]
            group = next(
                (
                    group
                    for group, used in enumerate(group_bits)
                    if used + bits <= CODE_BITS
                ),
                len(group_bits),
            )
            if group == len(group_bits):
                self.groups.append([])
                group_bits.append(0)
            self.groups[group].insert(0, column)
            fields[column] = group, group_bits[group], 2**bits - 1
            group_bits[group] += bits
        self.edges = np.append(0, np.cumsum([2**bits for bits in group_bits]))
        self.count = int(self.edges[-1])
        self.dtype = np.min_scalar_type(2 ** max(CODE_BITS, *group_bits) - 1)
        self.group, self.shift, self.mask = np.array(fields, self.dtype).T

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Pack bin indices of shape (rows, columns) into codes of shape (groups, rows)."""
        codes = np.zeros((len(self.groups), len(rows)), self.dtype)
        for group, shift, bin_indices in zip(self.group, self.shift, rows.T):
            codes[group] |= bin_indices.astype(self.dtype) << shift
        return codes

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into bin indices; the inverse of `pack`."""
        return ((codes[self.group] >> self.shift[:, None]) & self.mask[:, None]).T

    def by_cell(self, histogram: np.ndarray) -> np.ndarray:
        """Convert a histogram indexed by node and packed code into one indexed by node and bin."""
        marginals = {}
        for (*others, last), (start, stop) in zip(self.groups, pairwise(self.edges)):
            remaining = histogram[:, start:stop]
            for column in others:
                joint = remaining.reshape(len(histogram), 2 ** self.bits[column], -1)
                marginals[column], remaining = joint.sum(axis=2), joint.sum(axis=1)
            marginals[last] = remaining
        return np.concatenate(
            [marginals[column][:, :size] for column, size in enumerate(self.sizes)],
            axis=1,
        )


class FeatureBins:
    """Assigns a global bin ID (``cell``) to each numeric interval and category. A row is in one bin per column.

    A split is identified by a bin ID. Rows go right if they have that category, or that interval or a higher one.
    Each categorical column ends with a bin for rows with no indicator set. The sentinel ``count`` sends no row right.
    """

    def __init__(
        self, thresholds: Sequence[Sequence[float]], label_counts: Sequence[int]
    ):
        self.thresholds = thresholds
        self.label_counts = label_counts
        sizes = np.array([*map(len, thresholds), *label_counts]) + 1
        self.edges = np.append(0, np.cumsum(sizes))
        self.count = int(self.edges[-1])
        self.inputs = len(thresholds) + sum(label_counts)
        self.dtype = np.min_scalar_type(sizes.max())
        column = np.repeat(np.arange(len(sizes)), sizes)
        bin_index = np.arange(self.count) - self.edges[column]
        is_numeric = column < len(thresholds)
        bins_above = sizes[column] - 1 - bin_index
        is_indicator = ~is_numeric & (bins_above > 0)
        self.may_split = is_numeric | is_indicator
        self.slot = np.where(
            is_numeric, column, len(thresholds) + np.cumsum(is_indicator) - 1
        )
        self.column = np.append(column, 0)
        self.place = np.append(bin_index, sizes.max()).astype(self.dtype)
        self.reach = np.append(bins_above * is_numeric, 0).astype(self.dtype)

    def __reduce__(self) -> tuple:
        return FeatureBins, (self.thresholds, self.label_counts)

    @cached_property
    def codes(self) -> BinPacker:
        """The packer for a row's bin indices."""
        return BinPacker(np.diff(self.edges).tolist())

    @property
    def crowd(self) -> int:
        """Approximate rows per node at which aggregating by code becomes faster, although codes outnumber bins."""
        return max(self.codes.count, 2**CODE_BITS) // 8

    def places(self, features: np.ndarray) -> np.ndarray:
        """Convert rows in the `FeatureLayout.compact` format to their bin index within each column."""
        bin_indices = features.copy()
        for column, thresholds in enumerate(self.thresholds):
            bin_indices[:, column] = np.searchsorted(thresholds, features[:, column])
        return bin_indices.astype(self.dtype)


class Block(NamedTuple):
    """A block of training rows, binned by `FeatureBins.places`, and their targets."""

    number: int
    targets: np.ndarray
    rows: np.ndarray

    @property
    def sizes(self) -> Mapping[int, int]:
        """The row count keyed by block number, as in `Batch.sizes`."""
        return {self.number: len(self.targets)}


class Batch(NamedTuple):
    """The rows of several blocks, packed by `BinPacker`. ``sizes`` maps each block number to its row count."""

    sizes: Mapping[int, int]
    targets: np.ndarray
    codes: np.ndarray


def in_batches(cells: FeatureBins, blocks: Iterable[Block]) -> Iterator[Batch]:
    """Combine a partition's blocks into batches. Sampling is seeded per block, so batching does not affect it."""
    for group in batched(blocks, BATCH_BLOCKS):
        block_ids, targets, rows = zip(*group)
        yield Batch(
            dict(zip(block_ids, map(len, targets))),
            np.hstack(targets),
            cells.codes.pack(np.vstack(rows)),
        )


class RowSampler(NamedTuple):
    """Samples one tree's training rows: the fraction ``share`` if set, otherwise a bootstrap sample."""

    seed: int
    tree: int
    share: float | None = None

    def lots(self, rows: Block | Batch) -> np.ndarray:
        """Return each row's random sampling bucket. Regenerating buckets is cheaper than storing them."""
        return np.concatenate(
            [self._block_lots(number, size) for number, size in rows.sizes.items()]
        )

    def _block_lots(self, number: int, size: int) -> np.ndarray:
        words = np.random.PCG64([self.seed % 2**64, self.tree, number]).random_raw(
            math.ceil(size / 4)
        )
        return words.astype("<u8", copy=False).view("<u2")[:size]

    def takes(self, buckets: np.ndarray) -> np.ndarray:
        """Return a mask of the buckets whose rows are sampled at least once."""
        return (
            buckets >= _ZERO_WEIGHT_BUCKETS
            if self.share is None
            else buckets < math.ceil(self.share * SAMPLING_BUCKETS)
        )

    def repeats(self, buckets: np.ndarray) -> np.ndarray:
        """Return the sample weight (number of draws) for each bucket."""
        return (
            _take_unchecked(_BOOTSTRAP_WEIGHTS, buckets)
            if self.share is None
            else self.takes(buckets)
        )

    def counts(self, block: Block) -> np.ndarray:
        """Return the sample weight of each row in the block."""
        return self.repeats(self.lots(block))


class Splits(NamedTuple):
    """Node means (NaN if empty) and, for the nodes ``chosen`` to split, the bin ID, sqrt(gain) and child statistics."""

    means: np.ndarray
    chosen: np.ndarray
    cells: np.ndarray
    strengths: np.ndarray
    side_rows: np.ndarray
    side_means: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[tuple[np.ndarray, "Splits"]]) -> "Splits":
        """Merge partial results, given as (node indices, splits) pairs, into the splits for all nodes."""
        node_indices = np.concatenate([indices for indices, _ in parts])
        reindexed = (
            splits._replace(chosen=indices[splits.chosen]) for indices, splits in parts
        )
        means, chosen, *other_fields = map(np.concatenate, zip(*reindexed))
        order = chosen.argsort()
        return cls(
            means[node_indices.argsort()],
            *(field[order] for field in (chosen, *other_fields))
        )

    def without(self, node_indices: np.ndarray) -> "Splits":
        """Return these results with the splits of the given nodes removed."""
        keep_mask = ~np.isin(self.chosen, node_indices)
        return Splits(self.means, *(field[keep_mask] for field in self[1:]))


@dataclass
class Tree:
    """A regression tree stored as per-node arrays: split bin ID (``cell``), ``left`` child and predicted ``value``.

    The right child is at ``left + 1``. A leaf is its own left child.
    """

    cell: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, cells: FeatureBins, value: float) -> "Tree":
        """Create a single-leaf tree. ``value`` is the fallback prediction if no rows are sampled."""
        return cls(
            np.full(1, cells.count, np.int32),
            np.zeros(1, np.int32),
            np.full(1, value, float),
        )

    def leaves(
        self,
        rows: np.ndarray,
        cells: FeatureBins,
        depth: int,
        start: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the node each row reaches after ``depth`` steps from its ``start`` node (the root by default)."""
        nodes = np.zeros(len(rows), np.intp) if start is None else start
        if not depth:
            return nodes
        split_bin = _take_unchecked(cells.place, self.cell)
        span = _take_unchecked(cells.reach, self.cell)
        column_start = _take_unchecked(cells.column, self.cell) * len(rows)
        left = self.left.astype(np.intp)
        flat = rows.ravel("F")
        row_indices = np.arange(len(rows))
        for _ in range(depth):
            # Bin indices are unsigned, so an index below the split's wraps around and exceeds the span.
            goes_right = _take_unchecked(
                flat, _take_unchecked(column_start, nodes) + row_indices
            ) - _take_unchecked(split_bin, nodes) <= _take_unchecked(span, nodes)
            nodes = _take_unchecked(left, nodes) + goes_right
        return nodes

    def predict(
        self,
        rows: np.ndarray,
        cells: FeatureBins,
        depth: int,
        start: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf value for each row."""
        return _take_unchecked(self.value, self.leaves(rows, cells, depth, start))

    def leads_to(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the given nodes and their ancestors up to ``depth`` levels above."""
        on_path = np.zeros(len(self.left), bool)
        parents = np.zeros(len(self.left), np.intp)
        internal_nodes = np.flatnonzero(self.left != np.arange(len(self.left)))
        parents[self.left[internal_nodes]] = parents[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        for _ in range(depth + 1):
            on_path[nodes] = True
            nodes = parents[nodes]
        return on_path

    def extend(
        self, nodes: np.ndarray, splits: Splits, cells: FeatureBins
    ) -> np.ndarray:
        """Apply splits to the given leaves and return the new (left, right) child pairs."""
        children = len(self.left) + np.arange(2 * len(splits.chosen), dtype=np.int32)
        self.value[nodes] = np.where(
            np.isnan(splits.means), self.value[nodes], splits.means
        )
        self.cell[nodes[splits.chosen]] = splits.cells
        self.left[nodes[splits.chosen]] = children[::2]
        self.cell = np.append(self.cell, np.full_like(children, cells.count))
        self.left = np.append(self.left, children)
        self.value = np.append(self.value, splits.side_means)
        return children.reshape(-1, 2)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be valid; bounds checks would cost as much as the lookup."""
    return values.take(indices, mode="clip")


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    bits = np.packbits(mask).tobytes()
    return np.frombuffer(bits + bytes(-len(bits) % 8), np.uint64)


def _sent_right(codes: np.ndarray, cells: FeatureBins, cell: int) -> np.ndarray:
    column = cells.column[cell]
    shift = int(cells.codes.shift[column])
    row_bins = codes[cells.codes.group[column]] & (
        int(cells.codes.mask[column]) << shift
    )
    split_bin = int(cells.place[cell]) << shift
    return _to_bitset(
        row_bins >= split_bin if cells.reach[cell] else row_bins == split_bin
    )


class RowBitsets:
    """Routes rows through trees as bitsets, 64 rows per operation. A split's bitset is reused across trees."""

    def __init__(self, codes: np.ndarray, cells: FeatureBins):
        self.codes = codes
        self.cells = cells
        self.count = codes.shape[1]
        self._sent_right = lru_cache(MAX_CACHED_BITSETS)(
            partial(_sent_right, codes, cells)
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return self.cells.codes.unpack(self.codes).astype(self.cells.dtype)

    @cached_property
    def _everyone(self) -> np.ndarray:
        return _to_bitset(np.ones(self.count, bool))

    def walk(
        self, tree: Tree, depth: int, node_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse ``depth`` levels, within ``node_mask`` if given. Return the nodes reached and their row bitsets."""
        nodes, bitsets = np.zeros(1, np.intp), self._everyone[None]
        for _ in range(depth):
            if not bitsets.size:
                break
            left, right = child_bitsets = np.empty((2, *bitsets.shape), bitsets.dtype)
            np.concatenate(
                [self._sent_right(bin_id) for bin_id in tree.cell[nodes].tolist()],
                out=right.ravel(),
            )
            right &= bitsets
            np.bitwise_xor(bitsets, right, out=left)
            children = tree.left[nodes]
            nodes, bitsets = np.concatenate(
                [children, children + 1], dtype=np.intp
            ), child_bitsets.reshape(-1, bitsets.shape[1])
            reached = np.logical_and(
                np.bitwise_or.reduce(bitsets, axis=1),
                node_mask is None or _take_unchecked(node_mask, nodes),
            )
            if not reached.all():
                nodes, bitsets = nodes[reached], bitsets[reached]
        return nodes, bitsets

    def members(self, bitsets: np.ndarray) -> np.ndarray:
        """Return a mask of the rows contained in any of the bitsets."""
        return np.unpackbits(
            np.bitwise_or.reduce(bitsets).view(np.uint8), count=self.count
        ).view(bool)

    def owners(self, bitsets: np.ndarray) -> np.ndarray:
        """Return the index of the disjoint bitset containing each row, or 0 if none. Each halving yields one bit."""
        bitset_indices = np.zeros(self.count, np.min_scalar_type(len(bitsets)))
        for bit in reversed(range((len(bitsets) - 1).bit_length())):
            bitsets, upper = bitsets[: 2**bit].copy(), bitsets[2**bit :]
            bitset_indices += bitset_indices
            bitset_indices += self.members(upper).view(np.uint8)
            bitsets[: len(upper)] |= upper
        return bitset_indices

    def predict(self, tree: Tree, depth: int) -> np.ndarray:
        """Return the leaf value for each row."""
        bitset_depth = min(depth, BITSET_DEPTH)
        nodes, bitsets = self.walk(tree, bitset_depth)
        if bitset_depth == depth:
            return _take_unchecked(tree.value[nodes], self.owners(bitsets))
        return tree.predict(
            self._places,
            self.cells,
            depth - bitset_depth,
            _take_unchecked(nodes, self.owners(bitsets)),
        )


class _HistogramBuffer:
    """A histogram by bin or by packed code, depending on ``edges``. Allocates space only for ``nodes`` with rows."""

    def __init__(self, edges: np.ndarray, node_count: int):
        self.nodes = np.zeros(0, int)
        self.tally = np.zeros((0, edges[-1]), complex)
        self._edges = edges
        self._starts = np.full(node_count, -1)

    def starts(self, nodes: np.ndarray) -> np.ndarray:
        new_nodes = nodes[self._starts[nodes] < 0]
        if len(new_nodes):
            previous, self.nodes = self.tally, np.append(self.nodes, new_nodes)
            self._starts[new_nodes] = (
                previous.size + np.arange(len(new_nodes)) * self._edges[-1]
            )
            self.tally = np.zeros((len(self.nodes), self._edges[-1]), complex)
            self.tally[: len(previous)] = previous
        return self._starts[nodes]

    def add(
        self, offsets: np.ndarray, columns: Iterable[np.ndarray], updates: np.ndarray
    ) -> None:
        for edge, indices in zip(self._edges, columns):
            np.add.at(self.tally.ravel()[edge:], offsets + indices, updates)


class SparseTally(NamedTuple):
    """A sparse histogram that stores only the non-empty (``filled``) bins of non-empty ``nodes``."""

    nodes: np.ndarray
    filled: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, histogram: np.ndarray) -> "SparseTally":
        """Build a sparse histogram from the dense histogram of the given nodes."""
        non_empty = histogram.real > 0
        entries = histogram.ravel()[np.flatnonzero(non_empty)]
        counts = entries.real.astype(
            np.min_scalar_type(int(entries.real.max(initial=0)))
        )
        return cls(nodes, np.packbits(non_empty), counts, entries.imag.copy())

    def add_to(self, histogram: np.ndarray) -> None:
        """Add these bins to a dense histogram in place."""
        dense = np.zeros((len(self.nodes), histogram.shape[1]), complex)
        non_empty = np.unpackbits(self.filled, count=dense.size).view(bool)
        dense.ravel()[np.flatnonzero(non_empty)] = self.rows + 1j * self.sums
        histogram[self.nodes] += dense


class Frontier(NamedTuple):
    """Leaves of a tree whose histograms are built together. None is deeper than ``level``.

    A histogram holds a complex number per node and bin, so one addition updates both the row count and target sum.
    """

    draw: RowSampler
    tree: Tree
    nodes: np.ndarray
    level: int

    def tally(
        self,
        cells: FeatureBins,
        batches: Iterable[tuple[Batch, RowBitsets]],
        min_packed_rows: int,
    ) -> SparseTally:
        """Return the result of `full_tally` as a sparse histogram."""
        return SparseTally.of(*self.full_tally(cells, batches, min_packed_rows))

    def full_tally(
        self,
        cells: FeatureBins,
        batches: Iterable[tuple[Batch, RowBitsets]],
        min_packed_rows: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the frontier indices of the nodes that a task's sampled rows reach, and their dense histogram.

        A categorical column costs one addition per row, however many indicators it has. If a batch has at least
        ``min_packed_rows`` rows in a node, all columns packed into the same code share that addition.
        """
        frontier_indices = np.full(len(self.tree.left), -1)
        frontier_indices[self.nodes] = np.arange(len(self.nodes))
        by_bin = _HistogramBuffer(cells.edges, len(self.nodes))
        by_code = _HistogramBuffer(cells.codes.edges, len(self.nodes))
        node_mask = self.tree.leads_to(self.nodes, self.level)
        for batch, row_bitsets in batches:
            nodes, bitsets = row_bitsets.walk(self.tree, self.level, node_mask)
            if not len(nodes):
                continue
            buckets = self.draw.lots(batch)
            bitsets = bitsets & _to_bitset(self.draw.takes(buckets))
            counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.uint32)
            for buffer, selected in (
                (by_bin, (counts > 0) & (counts < min_packed_rows)),
                (by_code, counts >= min_packed_rows),
            ):
                if not selected.any():
                    continue
                node_bitsets = bitsets[selected]
                row_indices = np.flatnonzero(row_bitsets.members(node_bitsets))
                bitset_indices = row_bitsets.owners(node_bitsets)
                offsets = buffer.starts(frontier_indices[nodes[selected]])
                for start in range(0, len(row_indices), ADDED_ROWS):
                    chunk = row_indices[start : start + ADDED_ROWS]
                    updates = self.draw.repeats(_take_unchecked(buckets, chunk)).astype(
                        complex
                    )
                    np.multiply(
                        updates.real,
                        _take_unchecked(batch.targets, chunk),
                        out=updates.imag,
                    )
                    codes = [_take_unchecked(group, chunk) for group in batch.codes]
                    columns = (
                        codes
                        if buffer is by_code
                        else cells.codes.unpack(np.array(codes)).T
                    )
                    buffer.add(
                        _take_unchecked(
                            offsets, _take_unchecked(bitset_indices, chunk)
                        ),
                        columns,
                        updates,
                    )
        reached = np.union1d(by_bin.nodes, by_code.nodes)
        histogram = np.zeros((len(reached), cells.count), complex)
        histogram[np.searchsorted(reached, by_bin.nodes)] = by_bin.tally
        if len(by_code.nodes):
            histogram[np.searchsorted(reached, by_code.nodes)] += cells.codes.by_cell(
                by_code.tally
            )
        return reached, histogram


def with_bitsets(
    cells: FeatureBins, batches: Iterable[Batch]
) -> Iterator[tuple[Batch, RowBitsets]]:
    """Pair each batch with its `RowBitsets`, as `Frontier.tally` expects."""
    return ((batch, RowBitsets(batch.codes, cells)) for batch in batches)


def subtract_trees(
    trees: Sequence[Tree], cells: FeatureBins, depth: int, batch: Batch
) -> Batch:
    """Return the batch with its targets replaced by the residuals after subtracting the trees' predictions."""
    prepare_worker()
    row_bitsets = RowBitsets(batch.codes, cells)
    return batch._replace(
        targets=batch.targets - sum(row_bitsets.predict(tree, depth) for tree in trees)
    )


def _compute_split_totals(
    histogram: np.ndarray, cells: FeatureBins
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's totals and the right-child totals of each candidate split."""
    right = histogram.copy()
    for start, stop in pairwise(cells.edges[: len(cells.thresholds) + 1]):
        histogram[:, start:stop][:, ::-1].cumsum(
            axis=1, out=right[:, start:stop][:, ::-1]
        )
    return histogram[:, : cells.edges[1]].sum(axis=1, keepdims=True), right


def _means(totals: np.ndarray) -> np.ndarray:
    return totals.imag / np.maximum(totals.real, 1)


def _compute_split_scores(
    whole: np.ndarray, right: np.ndarray, cells: FeatureBins, min_leaf_rows: int
) -> np.ndarray:
    """Return the square root of each split's gain, or 0 for invalid splits."""
    scores = np.empty(right.shape)
    chunk_size = max(SPLIT_SEARCH_BINS // cells.count, 1)
    for start in range(0, len(right), chunk_size):
        chunk = slice(start, start + chunk_size)
        right_counts = right[chunk].real.copy()
        right_sums = right[chunk].imag.copy()
        left_counts = whole[chunk].real - right_counts
        left_sums = whole[chunk].imag - right_sums
        mean_diffs = np.abs(
            left_sums / np.maximum(left_counts, 1)
            - right_sums / np.maximum(right_counts, 1)
        )
        is_valid = cells.may_split & (
            np.minimum(left_counts, right_counts) >= min_leaf_rows
        )
        is_valid &= mean_diffs > ROUNDING_TOLERANCE * np.abs(_means(whole[chunk]))
        scores[chunk] = (
            np.sqrt(left_counts * right_counts / np.maximum(whole[chunk].real, 1))
            * mean_diffs
            * is_valid
        )
    return scores


def find_best_splits(
    histogram: np.ndarray,
    cells: FeatureBins,
    min_leaf_rows: int,
    feature_mask: np.ndarray | None = None,
) -> Splits:
    """Find each node's split that most reduces squared error, with at least ``min_leaf_rows`` rows per child.

    ``feature_mask`` marks the features each node may split on; by default all are allowed.
    """
    node_totals, right = _compute_split_totals(histogram, cells)
    scores = _compute_split_scores(node_totals, right, cells, min_leaf_rows)
    if feature_mask is not None:
        scores *= feature_mask[:, cells.slot]
    split_nodes = np.flatnonzero(scores.max(axis=1) > 0)
    best = split_nodes, scores.argmax(axis=1)[split_nodes]
    child_totals = np.column_stack(
        [node_totals[split_nodes, 0] - right[best], right[best]]
    )
    means = np.where(node_totals.real > 0, _means(node_totals), np.nan)[:, 0]
    return Splits(
        means, *best, scores[best], child_totals.real.copy(), _means(child_totals)
    )


def rank_splits(
    histogram: np.ndarray,
    cells: FeatureBins,
    min_leaf_rows: int,
    feature_mask: np.ndarray,
) -> np.ndarray:
    """Return the bin IDs of a single node's valid splits on the features in ``feature_mask``, best first."""
    (scores,) = (
        _compute_split_scores(
            *_compute_split_totals(histogram[None], cells), cells, min_leaf_rows
        )
        * feature_mask[cells.slot]
    )
    return np.argsort(-scores, stable=True)[: np.count_nonzero(scores > 0)]


def find_unstable_nodes(
    histogram: np.ndarray, cells: FeatureBins, min_leaf_rows: int, error_bound: float
) -> np.ndarray:
    """Return the indices of nodes whose best split could change if their sums were off by ``error_bound``."""
    scores = _compute_split_scores(
        *_compute_split_totals(histogram, cells), cells, min_leaf_rows
    )
    # Skip empty bins: an empty interval exactly duplicates the next interval's split.
    near_best = (scores >= scores.max(axis=1, keepdims=True) - 2 * error_bound) & (
        histogram.real > 0
    )
    return np.flatnonzero(near_best.sum(axis=1) > 1)
