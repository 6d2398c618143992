"""Shared tree ensemble components: binned training data (about one byte per value) and the fitted model."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.models.dataset import Dataset
from tillcast.models.layout import COMPACT_INPUTS_COLUMN, FeatureLayout
from tillcast.models.splits import Block, FeatureBins, RowBitsets, Splits, Tree
from tillcast.sources.files import Journal
from tillcast.sources.scratch import distribute_package

# Maximum rows per block, chosen so that the working set fits in the CPU cache.
BLOCK_ROWS = 2**15

# Maximum bins per histogram. Larger tree levels are split across several histograms.
TALLY_CELLS = 2**20

# Bin thresholds are computed from about this many values per feature, sampled at evenly spaced ranks.
QUANTILE_SAMPLE_SIZE = 2**14

# Number of Spark's Arrow batches scored together; a single one is too small to amortize the per-tree setup.
SCORED_BATCHES = 6


@dataclass(frozen=True)
class TrainingRows:
    """Binned training data in ``blocks``, with the range, mean and sum of absolute values of the targets."""

    blocks: RDD
    cells: FeatureBins
    target_range: Sequence[float]
    mean: float
    magnitude: float

    @classmethod
    def of(cls, data: Dataset, tasks: int, max_bins: int) -> "TrainingRows":
        """Bin numeric features by approximate quantiles. A row's block and position depend only on the data."""
        distribute_package(data.rows.sparkSession)
        matrices = _deal_rows(data, tasks)
        num_numeric = len(data.layout.numeric)
        samples_per_partition = max(QUANTILE_SAMPLE_SIZE // tasks, 4 * max_bins)

        def summarize_partition(matrix: np.ndarray) -> tuple[np.ndarray, float, float]:
            ranks = (
                np.linspace(0, len(matrix) - 1, min(samples_per_partition, len(matrix)))
                .round()
                .astype(int)
            )
            samples = np.array(
                [np.sort(values)[ranks] for values in matrix.T[: 1 + num_numeric]]
            )
            return samples, matrix[:, 0].sum(), np.abs(matrix[:, 0]).sum()

        partition_samples, sums, abs_sums = zip(
            *matrices.map(summarize_partition).collect()
        )
        samples = np.hstack(partition_samples)
        if not np.isfinite(samples).all():
            raise InputError("trees need finite inputs and targets")
        bins = _cells(
            data.layout,
            [_compute_thresholds(values, max_bins) for values in samples[1:]],
        )
        binned_rdd = matrices.map(
            lambda matrix: (matrix[:, 0], bins.places(matrix[:, 1:]))
        )
        target_range = [float(samples[0].min()), float(samples[0].max())]
        return cls(
            split_into_blocks(binned_rdd),
            bins,
            target_range,
            sum(sums) / data.train_rows,
            sum(abs_sums),
        )


def _deal_rows(data: Dataset, tasks: int) -> RDD:
    """Hash-partition the training data into one matrix per non-empty partition: target, then compact features."""
    values = F.concat(F.array(F.col(data.target).cast("double")), COMPACT_INPUTS_COLUMN)
    # Exclude categories from the hash: one that appears only in the test set shifts the indices of the others.
    row_hash = F.xxhash64(*data.keys, F.slice(values, 1, 1 + len(data.layout.numeric)))
    hashed_df = data.layout.compact(data.train).select(
        row_hash.alias("hash"), values.alias("values")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["values"].flatten().to_numpy(zero_copy_only=False).tobytes()
            yield pa.RecordBatch.from_pylist([{"rows": len(batch), "packed": packed}])

    def deserialize_batches(batches: Iterator[Row]) -> list[np.ndarray]:
        matrices = [
            np.frombuffer(batch.packed).reshape(batch.rows, -1) for batch in batches
        ]
        return [np.concatenate(matrices)] if matrices else []

    partitioned_df = hashed_df.repartition(tasks, "hash").sortWithinPartitions(
        "hash", "values"
    )
    return partitioned_df.mapInArrow(
        serialize_batches, "rows bigint, packed binary"
    ).rdd.mapPartitions(deserialize_batches)


def _compute_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    distinct = np.unique(values)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.quantile(
            values, np.arange(1, max_bins) / max_bins, method="lower"
        )
        split_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=split_indices[-1])
        )
    return (distinct[split_indices] / 2 + distinct[split_indices + 1] / 2).tolist()


def _cells(layout: FeatureLayout, thresholds: Sequence[Sequence[float]]) -> FeatureBins:
    return FeatureBins(
        thresholds,
        [len(categories) for categories in layout.indicators.values() if categories],
    )


def split_into_blocks(rdd: RDD) -> RDD:
    """Concatenate each partition's (targets, rows) pairs and split them into evenly sized, uniquely numbered blocks."""
    num_partitions = rdd.getNumPartitions()
    max_rows = BLOCK_ROWS

    def split_partition(
        partition_id: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[Block]:
        concatenated = (np.concatenate(field) for field in zip(*pairs))
        chunks = (
            np.array_split(field, math.ceil(len(field) / max_rows))
            for field in concatenated
        )
        return (
            Block(partition_id + index * num_partitions, *fields)
            for index, fields in enumerate(zip(*chunks))
        )

    return rdd.mapPartitionsWithIndex(split_partition)


def compute_feature_importances(
    splits_by_tree: Sequence[Sequence[Splits]], bins: FeatureBins, per_tree: bool
) -> list[float]:
    """Return each feature's fraction of the squared-error gain, over all splits or ``per_tree`` and then averaged."""
    feature_indices = [
        bins.slot[np.concatenate([splits.cells for splits in tree_splits])]
        for tree_splits in splits_by_tree
    ]
    scores = [
        np.concatenate([splits.strengths for splits in tree_splits])
        for tree_splits in splits_by_tree
    ]
    max_score = max(tree_scores.max(initial=0) for tree_scores in scores)
    importances = np.zeros(bins.inputs)
    for tree_features, tree_scores in zip(feature_indices, scores):
        gains = np.bincount(tree_features, (tree_scores / max_score) ** 2, bins.inputs)
        importances += gains / (gains.sum() or 1) if per_tree else gains
    return (importances / (importances.sum() or 1)).tolist()


def _build_row_bitsets(
    features: pa.StructArray, layout: FeatureLayout, bins: FeatureBins
) -> RowBitsets:
    values = layout.compact_plain(features)
    if np.isnan(values).any():
        raise InputError("trees cannot score an input that is NaN")
    return RowBitsets(bins.codes.pack(bins.places(values)), bins)


@dataclass
class TreeEnsemble:
    """A fitted tree ensemble. It mirrors the MLlib model API, so it can be stored and scored alongside MLlib models.

    Predictions are summed over the trees, or averaged if ``mean_range`` (the range of the training targets) is set.
    """

    layout: FeatureLayout
    cells: FeatureBins
    trees: Sequence[Tree]
    depth: int
    seed: int
    importances: Sequence[float]
    mean_range: Sequence[float] | None = None

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def getSeed(self) -> int:
        """Return the random seed used for sampling."""
        return self.seed

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the squared-error gain."""
        return DenseVector(self.importances)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        spark = SparkSession.active()
        distribute_package(spark)
        return spark.sparkContext.broadcast(self.trees)

    def _scorer(self) -> Callable[[pa.StructArray], pa.Array]:
        """Return a function that scores `FeatureLayout.plain` features. The trees are broadcast once and reused."""
        trees = self._shared_trees
        layout = self.layout
        bins = self.cells
        depth, mean_range = self.depth, self.mean_range

        def score(features: pa.StructArray) -> pa.Array:
            row_bitsets = _build_row_bitsets(features, layout, bins)
            total = sum(row_bitsets.predict(tree, depth) for tree in trees.value)
            # Clipping only corrects rounding error; a mean of targets cannot otherwise leave their range.
            return pa.array(
                np.clip(total / len(trees.value), *mean_range) if mean_range else total
            )

        return score

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        score = self._scorer()

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for group in batched(batches, SCORED_BATCHES):
                yield score(pa.concat_arrays(group))

        return rows.withColumn(
            "prediction", predict(self.layout.plain(rows, rows.columns))
        )

    def predict_each(self, input_col: str) -> Column:
        """Return a prediction for each element of an array column of `FeatureLayout.plain` features."""
        score = self._scorer()

        @F.arrow_udf("array<double>")
        def predict(feature_lists: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                feature_lists.offsets, score(feature_lists.values)
            )

        return predict(input_col)

    def errors_by_tree(self, rows: DataFrame, target: str) -> list[float]:
        """Compute the RMSE of the cumulative prediction after each tree, in a single pass over the data."""
        trees = self._shared_trees
        layout = self.layout
        bins = self.cells
        depth = self.depth

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_count, sse = 0, np.zeros(len(trees.value))
            for batch in map(pa.concat_batches, batched(batches, SCORED_BATCHES)):
                row_bitsets = _build_row_bitsets(batch["plain"], layout, bins)
                residuals = batch[target].to_numpy(zero_copy_only=False)
                row_count += len(batch)
                for tree_index, tree in enumerate(trees.value):
                    residuals = residuals - row_bitsets.predict(tree, depth)
                    sse[tree_index] += np.square(residuals).sum()
            yield pa.record_batch(
                {
                    "tree": np.arange(len(sse)),
                    "rows": [row_count] * len(sse),
                    "squares": sse,
                }
            )

        input_df = rows.select(
            layout.plain(rows, rows.columns).alias("plain"),
            F.col(target).cast("double"),
        )
        sse_df = input_df.mapInArrow(
            sum_squared_errors, "tree bigint, rows bigint, squares double"
        )
        rmse_df = sse_df.groupBy("tree").agg(F.sqrt(F.sum("squares") / F.sum("rows")))
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def save(self, path: str) -> None:
        """Write the trees to Parquet, one row per tree, along with the metadata needed for scoring."""
        spark = SparkSession.active()
        node_arrays = {
            name: [getattr(tree, name) for tree in self.trees]
            for name in ("cell", "left", "value")
        }
        spark.createDataFrame(
            pa.table({"tree": np.arange(len(self.trees)), **node_arrays})
        ).write.parquet(f"{path}/trees")
        metadata = {
            name: getattr(self, name)
            for name in ("depth", "seed", "importances", "mean_range")
        }
        feature_metadata = {
            "layout": asdict(self.layout),
            "thresholds": self.cells.thresholds,
        }
        Journal(spark, f"{path}/facts").append(metadata | feature_metadata)

    @classmethod
    def load(cls, path: str) -> "TreeEnsemble":
        """Load the ensemble saved at ``path``."""
        spark = SparkSession.active()
        metadata = Journal(spark, f"{path}/facts").latest()
        layout = FeatureLayout(**metadata.pop("layout"))
        bins = _cells(layout, metadata.pop("thresholds"))
        table = spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        columns = (
            [np.array(nodes.values) for nodes in table[name]]
            for name in ("cell", "left", "value")
        )
        return cls(
            layout,
            bins,
            [Tree(*node_arrays) for node_arrays in zip(*columns)],
            **metadata,
        )
