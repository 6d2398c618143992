"""A random forest trained level by level: tasks compute partial histograms, and a shuffle merges them per node.

MLlib's forest updates every one-hot indicator for every row, and every task shuffles dense histograms for all nodes.
For deep trees on high-cardinality features, that dominates training time and disk usage. Here each categorical value
is counted once, and rows that tend to reach the same nodes are co-located. Tasks split partition-local nodes themselves
and shuffle only the non-empty bins of the others. Histograms of the largest nodes are derived by subtracting the
sibling's from the parent's. The driver holds the trees and a bounded number of histograms, never the rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

from tillcast.models.dataset import Dataset
from tillcast.models.splits import (
    SAMPLING_BUCKETS,
    ROUNDING_TOLERANCE,
    Block,
    FeatureBins,
    RowSampler,
    Frontier,
    SparseTally,
    Splits,
    Tree,
    find_best_splits,
    find_unstable_nodes,
    in_batches,
    prepare_worker,
    with_bitsets,
)
from tillcast.models.trees import (
    TALLY_CELLS,
    TrainingRows,
    TreeEnsemble,
    compute_feature_importances,
    split_into_blocks,
)
from tillcast.session import run_concurrently

# Approximate number of histogram bins per Spark job. Larger forest levels are split across several jobs.
JOB_CELLS = 2**24

# Number of concurrent jobs, so that histogram computation overlaps with job setup and split search.
PARALLEL_JOBS = 2

# Maximum number of parent histogram bins cached for the next level, across all trees.
PARENT_CELLS = 2**19

# Depth of the tree whose leaves determine how rows are partitioned.
GUIDE_DEPTH = 8

# With at least this many partition-local nodes, splitting them locally is faster than shuffling their histograms.
OWN_NODES = 8


def fit_random_forest(
    dataset: Dataset,
    settings: RandomForestRegressor,
    tasks: int,
    rows: TrainingRows | None = None,
) -> TreeEnsemble:
    """Fit a forest to all training rows, using the tree count, depth, leaf size, bins and seed from ``settings``.

    Each tree has its own bootstrap sample and may split on any feature. The same rows and number of ``tasks``
    produce the same forest on any cluster. Pass ``rows`` to reuse existing `TrainingRows` for ``dataset``.
    """
    seed = settings.getSeed()
    max_depth = settings.getMaxDepth()
    min_leaf_rows = settings.getMinInstancesPerNode()
    samplers = [
        RowSampler(seed, tree_index) for tree_index in range(settings.getNumTrees())
    ]
    rows = rows or TrainingRows.of(dataset, tasks, settings.getMaxBins())
    cached_rdds = [rows.blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        if tasks > 1:
            cached_rdds.append(
                _repartition_by_leaf(rows, seed, min_leaf_rows).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            )
        trees, splits = _fit_trees(
            replace(rows, blocks=cached_rdds[-1]), samplers, max_depth, min_leaf_rows
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    importances = compute_feature_importances(splits, rows.cells, per_tree=True)
    return TreeEnsemble(
        dataset.layout,
        rows.cells,
        trees,
        max_depth,
        seed,
        importances,
        rows.target_range,
    )


def _sort_by_index(indexed_values: Iterable[tuple]) -> list:
    """Return values in index order, since nondeterministic shuffle order would affect rounding and sampling."""
    return [value for _, value in sorted(indexed_values, key=lambda pair: pair[0])]


def _repartition_by_leaf(rows: TrainingRows, seed: int, min_leaf_rows: int) -> RDD:
    """Repartition rows by their leaf in a guide tree, so that each task sees few nodes of any tree.

    Large leaves are spread randomly over several partitions to avoid skew.
    """
    sampler = RowSampler(seed, 0, share=1.0)
    bins = rows.cells
    num_partitions = rows.blocks.getNumPartitions()
    (guide_tree,), (guide_splits,) = _fit_trees(
        rows, [sampler], GUIDE_DEPTH, min_leaf_rows
    )
    starts = np.zeros(len(guide_tree.left))
    widths = np.full(len(guide_tree.left), float(num_partitions))
    parents = sorted(
        np.flatnonzero(guide_tree.cell < bins.count), key=guide_tree.left.__getitem__
    )
    for parent, child_sizes in zip(
        parents, np.concatenate([splits.side_rows for splits in guide_splits])
    ):
        left = guide_tree.left[parent]
        widths[left : left + 2] = widths[parent] * child_sizes / child_sizes.sum()
        starts[left : left + 2] = starts[parent], starts[parent] + widths[left]

    def assign_partitions(block: Block) -> Iterator[tuple]:
        leaves = guide_tree.leaves(block.rows, bins, GUIDE_DEPTH)
        partition_ids = (
            (starts[leaves] + widths[leaves] * sampler.lots(block) / SAMPLING_BUCKETS)
            .astype(int)
            .clip(max=num_partitions - 1)
        )
        for partition_id in np.unique(partition_ids).tolist():
            yield partition_id, (
                block.number,
                (
                    block.targets[partition_ids == partition_id],
                    block.rows[partition_ids == partition_id],
                ),
            )

    return split_into_blocks(
        rows.blocks.flatMap(assign_partitions)
        .partitionBy(num_partitions, int)
        .values()
        .mapPartitions(_sort_by_index)
    )


class _Part(NamedTuple):
    """A task's result for a frontier: indices and splits of locally ``decided`` nodes, and histograms of the rest."""

    decided: list[tuple[np.ndarray, Splits]]
    tally: SparseTally

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        histograms: np.ndarray,
        sizes: np.ndarray,
        bins: FeatureBins,
        min_leaf_rows: int,
    ) -> "_Part":
        """Find splits for partition-local nodes, whose local row count equals their total in ``sizes``."""
        is_local = histograms.real[:, : bins.edges[1]].sum(axis=1) == sizes[nodes]
        if np.count_nonzero(is_local) < OWN_NODES:
            return cls([], SparseTally.of(nodes, histograms))
        return cls(
            [
                (
                    nodes[is_local],
                    find_best_splits(histograms[is_local], bins, min_leaf_rows),
                )
            ],
            SparseTally.of(nodes[~is_local], histograms[~is_local]),
        )


class _SplitSearch(NamedTuple):
    """A split search over a frontier and the larger siblings of its first nodes, derived from ``parents`` histograms.

    ``fertile`` flags the nodes whose children may split further. Up to ``room`` of those return their histogram for
    caching. ``sizes`` holds each frontier node's sampled row count, or 0 if the search always needs its histogram.
    """

    parents: np.ndarray
    fertile: np.ndarray
    room: int
    sizes: np.ndarray

    def run(
        self,
        partial_results: Sequence[_Part],
        bins: FeatureBins,
        min_leaf_rows: int,
        tolerance: float,
    ) -> "_Outcome":
        """Find the best splits, deferring nodes sensitive to subtraction rounding errors of up to ``tolerance``."""
        local_splits = [pair for result in partial_results for pair in result.decided]
        is_pending = np.ones(len(self.fertile), bool)
        for nodes, _ in local_splits:
            is_pending[nodes] = False
        pending_indices = np.flatnonzero(is_pending)
        histograms = np.zeros((len(pending_indices), bins.count), complex)
        num_aggregated = len(pending_indices) - len(self.parents)
        for _, partial_histogram in partial_results:
            partial_histogram._replace(
                nodes=pending_indices.searchsorted(partial_histogram.nodes)
            ).add_to(histograms)
        sibling_histograms = self.parents - histograms[: len(self.parents)]
        histograms[num_aggregated:] = np.where(
            sibling_histograms.real > 0, sibling_histograms, 0
        )
        deferred = num_aggregated + find_unstable_nodes(
            histograms[num_aggregated:], bins, min_leaf_rows, tolerance
        )
        splits = find_best_splits(histograms, bins, min_leaf_rows).without(deferred)
        skippable_rows = (
            splits.side_rows.max(axis=1) * self.fertile[pending_indices[splits.chosen]]
        )
        num_to_cache = min(self.room, np.count_nonzero(skippable_rows > bins.count))
        largest = splits.chosen[np.argsort(-skippable_rows, stable=True)[:num_to_cache]]
        merged_splits = Splits.joined([(pending_indices, splits), *local_splits])
        return _Outcome(
            merged_splits,
            pending_indices[deferred],
            merged_splits.chosen.searchsorted(pending_indices[largest]),
            histograms[largest],
        )


class _Outcome(NamedTuple):
    """A search result: the splits, deferred node indices (``put_off``) and histograms of the ``largest`` splits."""

    splits: Splits
    put_off: np.ndarray
    largest: np.ndarray
    tallies: np.ndarray


class _TreeBuilder:
    """Builds one tree. Pending leaves are tracked singly, or as (smaller, larger) pairs with a parent histogram."""

    def __init__(
        self,
        rows: TrainingRows,
        draw: RowSampler,
        max_depth: int,
        max_cached_histograms: int,
    ):
        self.tree = Tree.root(rows.cells, rows.mean)
        self.found = []
        self._cells = rows.cells
        self._draw = draw
        self._depth = max_depth
        self._step = max(TALLY_CELLS // rows.cells.count, 1)
        self._room = min(max_cached_histograms, self._step)
        self._levels = np.zeros(1, np.min_scalar_type(max_depth))
        self._singles = [np.zeros(1, int)]
        self._pairs = []

    def take_open(self) -> list[tuple[np.ndarray, Frontier, _SplitSearch]]:
        """Dequeue pending leaves as (nodes, frontier, search) groups. Call `settle` with each group's result."""
        smaller, larger = (
            np.array([pair for _, pair, _ in self._pairs], int).reshape(-1, 2).T
        )
        parent_histograms = np.array(
            [histogram for _, _, histogram in self._pairs], complex
        ).reshape(-1, self._cells.count)
        frontier_nodes = np.concatenate([smaller, *self._singles])
        groups = []
        self._singles, self._pairs = [], []
        sizes = np.concatenate(
            [[0], *(splits.side_rows.ravel() for splits in self.found)]
        )[frontier_nodes]
        # Always request the histograms needed for sibling subtraction, and those of the largest nodes for caching.
        cache_candidates = np.flatnonzero(
            (sizes > self._cells.count)
            & (self._levels[frontier_nodes] + 1 < self._depth)
        )
        sizes[
            cache_candidates[
                np.argsort(-sizes[cache_candidates], stable=True)[: 2 * self._room]
            ]
        ] = sizes[: len(smaller)] = 0
        for start in range(0, len(frontier_nodes), self._step):
            chunk = slice(start, start + self._step)
            nodes = np.append(frontier_nodes[chunk], larger[chunk])
            levels = self._levels[nodes]
            frontier = Frontier(
                self._draw, self.tree, frontier_nodes[chunk], int(levels.max())
            )
            groups.append(
                (
                    nodes,
                    frontier,
                    _SplitSearch(
                        parent_histograms[chunk],
                        levels + 1 < self._depth,
                        self._room,
                        sizes[chunk],
                    ),
                )
            )
        return groups

    def settle(self, nodes: np.ndarray, result: _Outcome) -> None:
        """Apply the splits to these leaves and enqueue their children."""
        splits, deferred, largest, histograms = result
        # A forest's splits use more memory than its trees, so drop the fields that the tree already stores.
        self.found.append(splits._replace(means=None, chosen=None, side_means=None))
        children = self.tree.extend(nodes, splits, self._cells)
        self._levels = np.append(
            self._levels, np.repeat(self._levels[nodes[splits.chosen]] + 1, 2)
        )
        unpaired = np.delete(children, largest, axis=0).ravel()
        self._singles += [
            nodes[deferred],
            unpaired[self._levels[unpaired] < self._depth],
        ]
        sizes = splits.side_rows[largest]
        pairs = zip(
            sizes.max(axis=1),
            np.take_along_axis(children[largest], sizes.argsort(stable=True), 1),
            histograms,
        )
        ranked_pairs = sorted([*self._pairs, *pairs], key=lambda entry: -entry[0])
        self._pairs = ranked_pairs[: self._room]
        self._singles += [pair for _, pair, _ in ranked_pairs[self._room :]]


def _fit_trees(
    rows: TrainingRows,
    samplers: Sequence[RowSampler],
    max_depth: int,
    min_leaf_rows: int,
) -> tuple[list[Tree], list[list[Splits]]]:
    """Fit one tree per sampler. Return the trees and their splits' bins, strengths and child sizes, in child order."""
    builders = [
        _TreeBuilder(
            rows, sampler, max_depth, PARENT_CELLS // (len(samplers) * rows.cells.count)
        )
        for sampler in samplers
    ]

    def run_job(job: Sequence[tuple]) -> list[_Outcome]:
        _, _, frontiers, searches = zip(*job)
        return _find_splits(rows, frontiers, searches, min_leaf_rows)

    while True:
        jobs, scheduled_bins = {}, 0
        for builder in builders:
            for nodes, frontier, search in builder.take_open():
                jobs.setdefault(scheduled_bins // JOB_CELLS, []).append(
                    (builder, nodes, frontier, search)
                )
                scheduled_bins += len(nodes) * rows.cells.count
        if not jobs:
            return [builder.tree for builder in builders], [
                builder.found for builder in builders
            ]
        actions = {
            f"job {job_index}": partial(run_job, job) for job_index, job in jobs.items()
        }
        for job, results in zip(
            jobs.values(),
            run_concurrently(SparkSession.active(), actions, PARALLEL_JOBS).values(),
        ):
            for (builder, nodes, _, _), result in zip(job, results):
                builder.settle(nodes, result)


def _find_splits(
    rows: TrainingRows,
    job: Sequence[Frontier],
    searches: Sequence[_SplitSearch],
    min_leaf_rows: int,
) -> list[_Outcome]:
    """Find splits in one Spark job, then delete its shuffle files so they don't accumulate across levels and trees."""
    sc = rows.blocks.context
    bins = rows.cells
    tolerance = ROUNDING_TOLERANCE * rows.magnitude
    frontiers_broadcast = sc.broadcast(
        [(frontier, search.sizes) for frontier, search in zip(job, searches)]
    )
    num_reducers = min(len(job), sc.defaultParallelism)
    # Use one broadcast per reducer so that each worker fetches only the searches it runs.
    search_broadcasts = [
        sc.broadcast(searches[reducer_id::num_reducers])
        for reducer_id in range(num_reducers)
    ]

    def compute_partial_results(
        partition_id: int, blocks: Iterator[Block]
    ) -> Iterator[tuple]:
        prepare_worker()
        batches = list(with_bitsets(bins, in_batches(bins, blocks)))
        for frontier_index, (frontier, sizes) in enumerate(frontiers_broadcast.value):
            yield frontier_index, (
                partition_id,
                _Part.of(
                    *frontier.full_tally(bins, batches, bins.crowd),
                    sizes,
                    bins,
                    min_leaf_rows,
                ),
            )

    def select_splits(
        group: tuple[int, Iterable[tuple[int, _Part]]],
    ) -> tuple[int, _Outcome]:
        prepare_worker()
        frontier_index, partial_results = group
        search = search_broadcasts[frontier_index % num_reducers].value[
            frontier_index // num_reducers
        ]
        return frontier_index, search.run(
            _sort_by_index(partial_results), bins, min_leaf_rows, tolerance
        )

    results_rdd = (
        rows.blocks.mapPartitionsWithIndex(compute_partial_results)
        .groupByKey(num_reducers, int)
        .map(select_splits)
    )
    results = _sort_by_index(results_rdd.collect())
    results_rdd.cleanShuffleDependencies()
    for broadcast in (frontiers_broadcast, *search_broadcasts):
        broadcast.destroy()
    return results
