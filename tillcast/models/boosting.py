"""Gradient-boosted trees that cache residuals on the executors and aggregate histograms once per tree level.

MLlib's boosting updates every one-hot indicator for every row at every level. Here each categorical value is counted
once, and only the smaller sibling's histogram is computed; the larger one's is derived by subtracting it from the
parent's. Only histograms are sent to the driver.
"""

import math
import pickle
from base64 import b64decode, b64encode
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Accumulator, AccumulatorParam, StorageLevel, TaskContext
from pyspark.ml.regression import GBTRegressor

from tillcast.models.dataset import Dataset
from tillcast.models.splits import (
    Batch,
    FeatureBins,
    RowSampler,
    Frontier,
    SparseTally,
    Splits,
    Tree,
    find_best_splits,
    in_batches,
    prepare_worker,
    rank_splits,
    subtract_trees,
    with_bitsets,
)
from tillcast.models.trees import (
    TALLY_CELLS,
    TrainingRows,
    TreeEnsemble,
    compute_feature_importances,
)

# Every this many trees, the residuals are recomputed in a single step to keep the RDD lineage short.
STRIDE = 16

# Spark local property that tells tasks which frontier to compute histograms for.
REQUEST_PROPERTY = "tillcast.boosting.request"

# Above this many tasks, histograms are merged with a two-stage treeReduce.
DIRECT_TASKS = 64

# Number of likely root splits whose child histograms are computed speculatively in the root's job.
GUESSED_SPLITS = 3

# Reserves three of a double's 53 significand bits for residuals that grow larger than their targets.
SUM_BITS = 50


def _compute_partition_histograms(
    cells: FeatureBins, batches: Iterable[Batch]
) -> list[SparseTally]:
    """Compute a partition's histograms for the requested frontier, holding one batch in memory at a time."""
    prepare_worker()
    frontier = pickle.loads(
        b64decode(TaskContext.get().getLocalProperty(REQUEST_PROPERTY))
    )
    # With few nodes, allocating space for all their codes is cheaper than aggregating each batch in two ways.
    dense_threshold = (
        1 if len(frontier.nodes) * cells.codes.count <= TALLY_CELLS else cells.crowd
    )
    return [frontier.tally(cells, with_bitsets(cells, batches), dense_threshold)]


class _PerTaskAccumulatorParam(AccumulatorParam):
    """Accumulates one value per task, so updates are idempotent when a task is rerun."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        return value1 | value2


def _accumulate_partition_histograms(
    cells: FeatureBins, accumulator: Accumulator, task: int, batches: Iterable[Batch]
) -> list:
    accumulator.add({task: _compute_partition_histograms(cells, batches)})
    return []


class Residuals:
    """Cached training rows with the residuals of the current ensemble. Spark can recompute lost partitions.

    Defining an RDD takes about as long as a histogram job, so all jobs for a tree reuse one RDD and are
    parameterized through `REQUEST_PROPERTY`.
    """

    def __init__(self, batches: RDD, cells: FeatureBins, max_depth: int):
        self.cells, self.depth = cells, max_depth
        self._anchor, self._cached = batches, set()
        self._context = batches.context
        self._tasks = batches.getNumPartitions()
        self._reports = self._context.accumulator({}, _PerTaskAccumulatorParam())
        self._switch_to(batches)

    def advance(self, trees: Sequence[Tree]) -> None:
        """Subtract the latest tree's predictions from the residuals."""
        if len(trees) % STRIDE:
            self._switch_to(
                self._current.map(
                    partial(subtract_trees, trees[-1:], self.cells, self.depth)
                )
            )
        else:
            # Anchor RDDs stay in the lineage sent to every later task, so broadcast their trees.
            trees_broadcast = self._context.broadcast(
                (trees[-STRIDE:], self.cells, self.depth)
            )
            self._anchor = self._anchor.map(
                lambda batch: subtract_trees(*trees_broadcast.value, batch)
            )
            self._switch_to(self._anchor)

    def tally(self, frontier: Frontier) -> np.ndarray:
        """Compute histograms over all rows. This populates the cache, so older residuals are then unpersisted."""
        shape = len(frontier.nodes), self.cells.count

        def sum_histograms(histograms: Iterable[SparseTally]) -> np.ndarray:
            total = np.zeros(shape, complex)
            for histogram in histograms:
                histogram.add_to(total)
            return total

        self._context.setLocalProperty(
            REQUEST_PROPERTY, b64encode(pickle.dumps(frontier)).decode()
        )
        if self._tasks <= DIRECT_TASKS:
            total = sum_histograms(self._gather())
        else:
            total = self._tallies().glom().map(sum_histograms).treeReduce(add)
        self._keep({self._current, self._anchor})
        return total

    def close(self) -> None:
        """Clear the request property and unpersist all cached RDDs."""
        self._context.setLocalProperty(REQUEST_PROPERTY, None)
        self._keep(set())

    def _tallies(self) -> RDD:
        return self._current.mapPartitions(
            partial(_compute_partition_histograms, self.cells)
        )

    def _gather(self) -> list[SparseTally]:
        """Fetch each task's histograms through the accumulator, falling back to ``collect``.

        Setting up ``collect`` takes about as long as running the job. Spark's asynchronous actions start much
        faster, but PySpark does not expose them.
        """
        self._reporting._jrdd.countAsync().get()
        histograms_by_task, self._reports.value = self._reports.value, {}
        # Spark only logs failed accumulator updates, so results may be missing.
        if len(histograms_by_task) < self._tasks:
            return self._tallies().collect()
        return [
            histogram
            for histograms in histograms_by_task.values()
            for histogram in histograms
        ]

    def _switch_to(self, batches: RDD) -> None:
        self._current = batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.add(batches)
        self._reporting = batches.mapPartitionsWithIndex(
            partial(_accumulate_partition_histograms, self.cells, self._reports)
        )

    def _keep(self, required_rdds: set[RDD]) -> None:
        for batches in self._cached - required_rdds:
            batches.unpersist()
        self._cached = required_rdds


def fit_boosted_trees(
    dataset: Dataset,
    settings: GBTRegressor,
    tasks: int,
    rows: TrainingRows | None = None,
) -> TreeEnsemble:
    """Fit boosted trees with squared-error loss to all training rows, interpreting ``settings`` as MLlib does.

    The first tree is the initial estimate. Rows are sampled per tree and features per node. Residuals are quantized
    to a unit near the floating-point precision of their total, so their sums are exact and the trees do not depend
    on the number of cores. Pass ``rows`` to reuse existing `TrainingRows` for ``dataset``.
    """
    seed = settings.getSeed()
    max_depth = settings.getMaxDepth()
    rows = rows or TrainingRows.of(dataset, tasks, settings.getMaxBins())
    unit = math.ldexp(1, math.frexp(rows.magnitude)[1] - SUM_BITS)

    def quantize(values: np.ndarray) -> np.ndarray:
        return np.round(values / unit) * unit

    # Jobs are short, so the overhead of a second wave of tasks would outweigh the load-balancing benefit.
    num_partitions = min(tasks, rows.blocks.context.defaultParallelism)
    keyed_blocks = rows.blocks.map(
        lambda block: (block.number, block._replace(targets=quantize(block.targets)))
    )
    batches = (
        keyed_blocks.partitionBy(num_partitions, int)
        .values()
        .mapPartitions(partial(in_batches, rows.cells))
    )
    trees = []
    splits_by_tree = []
    estimated_histogram = np.zeros(rows.cells.count, complex)
    with closing(Residuals(batches, rows.cells, max_depth)) as residuals:
        for iteration in range(settings.getMaxIter()):
            tree = Tree.root(rows.cells, 0.0 if trees else rows.mean)
            sampler, learning_rate = RowSampler(
                seed, iteration, settings.getSubsamplingRate()
            ), (2 * settings.getStepSize() if trees else 1)
            splits, estimated_histogram = _fit_tree(
                tree, residuals, sampler, settings, estimated_histogram, learning_rate
            )
            tree.value = quantize(tree.value * learning_rate)
            splits_by_tree.append(splits)
            trees.append(tree)
            residuals.advance(trees)
    return TreeEnsemble(
        dataset.layout,
        rows.cells,
        trees,
        max_depth,
        seed,
        compute_feature_importances(splits_by_tree, rows.cells, per_tree=False),
    )


class _SpeculativeHistogram:
    """A root histogram broken down by the sides of several candidate splits. Each row is still counted once.

    If the root uses one of these splits, its children need no separate job. Speculation never changes the tree.
    """

    def __init__(
        self, residuals: Residuals, draw: RowSampler, candidate_splits: Sequence[int]
    ):
        self.guessed = candidate_splits
        num_leaves = 2 ** len(candidate_splits)
        internal_nodes = np.arange(num_leaves - 1)
        leaf_nodes = np.arange(num_leaves - 1, 2 * num_leaves - 1)
        split_bins = np.repeat(
            [*candidate_splits, residuals.cells.count],
            2 ** np.arange(len(candidate_splits) + 1),
        )
        candidate_tree = Tree(
            split_bins,
            np.append(2 * internal_nodes + 1, leaf_nodes),
            np.zeros(len(split_bins)),
        )
        self._parts = residuals.tally(
            Frontier(draw, candidate_tree, leaf_nodes, len(candidate_splits))
        )
        self.root = self._parts.sum(axis=0, keepdims=True)

    def sides(self, split_bin: int) -> np.ndarray:
        """Return the left and right child histograms of a candidate split."""
        return self._parts.reshape(
            2 ** self.guessed.index(split_bin), 2, -1, self._parts.shape[1]
        ).sum(axis=(0, 2))


def _fit_tree(
    tree: Tree,
    residuals: Residuals,
    draw: RowSampler,
    settings: GBTRegressor,
    estimated_histogram: np.ndarray,
    learning_rate: float,
) -> tuple[list[Splits], np.ndarray]:
    """Fit a tree to the residuals, using ``estimated_histogram`` to pick candidate root splits.

    Return its splits and the estimated residual histogram after subtracting the tree scaled by ``learning_rate``.
    """
    bins = residuals.cells
    min_leaf_rows = settings.getMinInstancesPerNode()
    (rng,) = np.random.default_rng([draw.seed % 2**64, draw.tree]).spawn(1)
    feature_mask = (
        np.arange(bins.inputs)
        < float(settings.getFeatureSubsetStrategy()) * bins.inputs
    )
    nodes_per_job = max(TALLY_CELLS // (2 * bins.count), 1)

    def sample_features(num_nodes: int) -> np.ndarray:
        return rng.permuted(np.tile(feature_mask, (num_nodes, 1)), axis=1)

    root_features = sample_features(1)
    candidate_splits = rank_splits(
        estimated_histogram, bins, min_leaf_rows, root_features[0]
    )
    speculative = _SpeculativeHistogram(
        residuals,
        draw,
        candidate_splits[: min(GUESSED_SPLITS, nodes_per_job.bit_length())].tolist(),
    )
    pending = [(np.zeros(1, int), speculative.root, 0)]
    tree_splits = []
    residual_histogram = speculative.root[0].copy()
    while pending:
        nodes, histograms, level = pending.pop()
        splits = find_best_splits(
            histograms,
            bins,
            min_leaf_rows,
            sample_features(len(nodes)) if level else root_features,
        )
        tree_splits.append(splits)
        children = tree.extend(nodes, splits, bins)
        is_final = (tree.left[nodes] == nodes) | (level + 1 >= residuals.depth)
        residual_histogram.imag -= (
            learning_rate * tree.value[nodes[is_final]] @ histograms.real[is_final]
        )
        if is_final.all():
            continue
        size_order = splits.side_rows.argsort(axis=1, stable=True)
        children_by_size = np.take_along_axis(children, size_order, axis=1)
        if not level and splits.cells[0] in speculative.guessed:
            pending.append(
                (
                    children_by_size[0],
                    speculative.sides(splits.cells[0])[size_order[0]],
                    1,
                )
            )
            continue
        for start in range(0, len(children), nodes_per_job):
            smaller, larger = children_by_size[start : start + nodes_per_job].T
            smaller_histograms = residuals.tally(
                Frontier(draw, tree, smaller, level + 1)
            )
            larger_histograms = (
                histograms[splits.chosen[start : start + nodes_per_job]]
                - smaller_histograms
            )
            pending.append(
                (
                    np.append(smaller, larger),
                    np.vstack([smaller_histograms, larger_histograms]),
                    level + 1,
                )
            )
    return tree_splits, residual_histogram
