"""Tests for histograms and predictions on packed rows against a row-by-row reference implementation."""

import numpy as np
import pytest

from tillcast.models import splits
from tillcast.models.splits import (
    Block,
    FeatureBins,
    RowSampler,
    Frontier,
    RowBitsets,
    Tree,
    find_best_splits,
    in_batches,
    with_bitsets,
)

NARROW = FeatureBins([[], [0.5], range(6), range(31), range(31)], [2, 26])
WIDE = FeatureBins([range(11), range(31)], [70_000])


def make_random_blocks(bins):
    rng = np.random.default_rng(3)
    sizes, blocks = np.diff(bins.edges), []
    for block_index, row_count in enumerate((1, 64, 65, 130, 200)):
        rows = rng.integers(sizes, size=(row_count, len(sizes))).astype(bins.dtype)
        blocks.append(
            Block(
                3 * block_index, rng.integers(1000, size=row_count).astype(float), rows
            )
        )
    return blocks


def compute_histogram(frontier, bins, blocks, row_threshold):
    histogram = np.zeros((len(frontier.nodes), bins.count), complex)
    frontier.tally(
        bins, with_bitsets(bins, in_batches(bins, blocks)), row_threshold
    ).add_to(histogram)
    return histogram


def reference_histogram(frontier, bins, blocks):
    histogram = np.zeros((len(frontier.nodes), bins.count), complex)
    for block in blocks:
        leaves = frontier.tree.leaves(block.rows, bins, frontier.level)
        for leaf, row, target, count in zip(
            leaves, block.rows, block.targets, frontier.draw.counts(block)
        ):
            for node_index in np.flatnonzero(frontier.nodes == leaf):
                histogram[node_index, bins.edges[:-1] + row] += count * (
                    1 + 1j * target
                )
    return histogram


@pytest.mark.parametrize(("cells", "depth"), [(NARROW, 10), (WIDE, 3)])
@pytest.mark.parametrize("share", [None, 0.8, 1.0])
def test_packed_histograms_and_predictions_match_reference(
    cells, depth, share, monkeypatch
):
    monkeypatch.setattr(splits, "ADDED_ROWS", 50)
    blocks = make_random_blocks(cells)
    tree = Tree.root(cells, 0.0)
    nodes = np.zeros(1, int)
    for level in range(depth):
        frontier = Frontier(RowSampler(42, 1, share), tree, nodes, level)
        expected = reference_histogram(frontier, cells, blocks)
        for row_threshold in (1, 20, 1000):
            np.testing.assert_array_equal(
                compute_histogram(frontier, cells, blocks, row_threshold), expected
            )
        np.testing.assert_array_equal(
            compute_histogram(frontier._replace(nodes=nodes[::-2]), cells, blocks, 20),
            expected[::-2],
        )
        nodes = tree.extend(nodes, find_best_splits(expected, cells, 1), cells).ravel()
        for block in blocks:
            predicted = RowBitsets(cells.codes.pack(block.rows), cells).predict(
                tree, level + 1
            )
            np.testing.assert_array_equal(
                predicted, tree.predict(block.rows, cells, level + 1)
            )


def test_packing_reduces_column_count_and_round_trips():
    rows = make_random_blocks(NARROW)[-1].rows
    codes = NARROW.codes.pack(rows)
    assert (rows.shape[1], len(codes)) == (7, 2)
    np.testing.assert_array_equal(NARROW.codes.unpack(codes), rows)


def test_empty_partition_yields_zero_histogram():
    assert not compute_histogram(
        Frontier(RowSampler(42, 0), Tree.root(NARROW, 0.0), np.zeros(1, int), 0),
        NARROW,
        [],
        1,
    ).any()


def test_sampling_buckets_match_numpy_generator():
    expected = np.random.default_rng([42, 5, 7]).integers(
        splits.SAMPLING_BUCKETS, size=1001, dtype=np.uint16
    )
    np.testing.assert_array_equal(
        RowSampler(42, 5).lots(Block(7, np.zeros(1001), None)), expected
    )
