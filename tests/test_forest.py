"""Tests for the random forest, checked against an exhaustive split search on each tree's bootstrap sample."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import (
    SMALL_ENSEMBLES,
    assert_same_rows,
    make_low_cardinality_dataset,
)
from tillcast.errors import InputError
from tillcast.models import forest, trees
from tillcast.models.layout import FeatureLayout
from tillcast.models.splits import Block, RowSampler, in_batches, with_bitsets
from tillcast.models.store import ModelStore
from tillcast.models.training import FOREST, train_models

SETTINGS = replace(SMALL_ENSEMBLES, forest_trees=3, forest_depth=4)


@pytest.fixture(scope="module")
def data(spark):
    return make_low_cardinality_dataset(spark)


def reference_tree_predictions(features, targets, depth, min_leaf_rows):
    """Return per-row predictions from a greedy tree that minimises squared error at every split."""
    splits = [
        feature > threshold
        for feature in features.T
        for threshold in np.unique(feature)
    ]
    splits = [
        right for right in splits if min(right.sum(), (~right).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(targets), targets.mean())
    if depth and splits:
        best_split = min(
            splits,
            key=lambda right: sum(
                targets[mask].var() * mask.sum() for mask in (right, ~right)
            ),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                features[mask], targets[mask], depth - 1, min_leaf_rows
            )
    return predictions


def test_trees_choose_best_splits_regardless_of_partitioning(data, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 100)
    monkeypatch.setattr(forest, "TALLY_CELLS", 100)
    monkeypatch.setattr(forest, "JOB_CELLS", 400)
    monkeypatch.setattr(forest, "GUIDE_DEPTH", 2)
    model = forest.fit_random_forest(data, SETTINGS.estimator(FOREST), tasks=3)

    blocks = forest._repartition_by_leaf(
        trees.TrainingRows.of(data, 3, 32), 42, 5
    ).collect()
    rows = np.vstack([block.rows for block in blocks])
    targets = np.hstack([block.targets for block in blocks])
    features_by_amount = dict(
        data.layout.encode(data.train)
        .select("amount", vector_to_array("features"))
        .collect()
    )
    assert sorted(targets) == sorted(features_by_amount)
    features = np.array([features_by_amount[amount] for amount in targets])
    for tree_idx, tree in enumerate(model.trees):
        sample_idx = np.repeat(
            np.arange(len(rows)),
            np.hstack([RowSampler(42, tree_idx).counts(block) for block in blocks]),
        )
        expected = reference_tree_predictions(
            features[sample_idx], targets[sample_idx], 4, 5
        )
        np.testing.assert_allclose(
            tree.predict(rows[sample_idx], model.cells, 4), expected
        )


@pytest.mark.parametrize("outlier", [0.0, 1e40])
def test_histogram_subtraction_skips_largest_nodes_without_changing_trees(
    data, outlier, monkeypatch
):
    # The synthetic outlier dominates any sum it is part of. Both features give the same splits, so their gains tie.
    amount = F.col("amount") + F.when(F.col("qty") == 6, outlier).otherwise(0)
    modified_df = data.rows.withColumns({"amount": amount, "lag_1": -F.col("qty")})
    layout = replace(data.layout, numeric=["qty", "lag_1"])
    rows = trees.TrainingRows.of(
        replace(data, stored_rows=lambda: modified_df, layout=layout), 1, 32
    )
    num_bins = np.diff(rows.cells.edges)
    unseen_rows = (
        np.random.default_rng(1)
        .integers(num_bins, size=(2000, len(num_bins)))
        .astype(rows.cells.dtype)
    )
    monkeypatch.setattr(
        forest, "_find_splits", find_splits_spy := Mock(wraps=forest._find_splits)
    )

    def fit():
        find_splits_spy.reset_mock()
        model = forest.fit_random_forest(data, SETTINGS.estimator(FOREST), 1, rows)
        num_histograms = sum(
            len(frontier.nodes)
            for call in find_splits_spy.call_args_list
            for frontier in call.args[1]
        )
        return (
            num_histograms,
            [tree.predict(unseen_rows, rows.cells, 4) for tree in model.trees],
            model.importances,
        )

    num_histograms, predictions, importances = fit()
    monkeypatch.setattr(forest, "PARENT_CELLS", 0, raising=False)
    baseline_num_histograms, expected_predictions, expected_importances = fit()
    assert num_histograms < baseline_num_histograms or outlier
    np.testing.assert_allclose(predictions, expected_predictions, rtol=1e-10)
    np.testing.assert_allclose(importances, expected_importances, rtol=1e-10)


def test_trees_sample_rows_independently():
    block = Block(0, np.zeros(100_000), None)
    counts_a, counts_b = (
        RowSampler(42, tree_idx).counts(block) for tree_idx in range(2)
    )
    assert (counts_a.mean(), counts_a.var(), (counts_a == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.02
    assert RowSampler(42, 0, share=0.8).counts(block).mean() == pytest.approx(
        0.8, abs=0.01
    )


def test_categorical_features_are_not_one_hot_encoded(
    spark, tmp_path, data, monkeypatch
):
    monkeypatch.delattr(FeatureLayout, "encode")
    categories = [
        *(f"category_{n}" for n in range(300)),
        *data.layout.indicators["category"],
    ]
    wide_data = replace(
        data,
        layout=replace(
            data.layout, indicators=data.layout.indicators | {"category": categories}
        ),
    )
    models = [
        train_models(dataset, ModelStore(spark, str(tmp_path)), [FOREST], SETTINGS)[
            FOREST
        ]
        for dataset in (data, wide_data)
    ]
    assert_same_rows(
        *(model.score(data.test).select("line_id", "prediction") for model in models)
    )


def test_single_training_row_is_predicted_even_when_out_of_bag(data):
    row = data.train.orderBy("line_id").first()
    single_row_data = replace(
        data,
        stored_rows=lambda: data.rows.filter(F.col("line_id") == row.line_id),
        train_rows=1,
    )
    model = forest.fit_random_forest(
        single_row_data, SMALL_ENSEMBLES.estimator(FOREST), tasks=2
    )
    assert [list(tree.value) for tree in model.trees] == [[row.amount]] * 9 and not any(
        model.importances
    )


def test_rejects_nan_features(data):
    nan_data = replace(
        data, stored_rows=lambda: data.rows.withColumn("qty", F.lit(float("nan")))
    )
    with pytest.raises(InputError, match="finite"):
        forest.fit_random_forest(nan_data, SETTINGS.estimator(FOREST), tasks=1)


def test_shuffle_disk_usage_does_not_grow_with_forest_size(spark, tmp_path, data):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for folder in disk_block_manager.localDirsString()
            for path in Path(folder).rglob("shuffle_*.data")
        }

    def measure_shuffle_bytes(settings):
        existing_files = list_shuffle_files()
        train_models(data, ModelStore(spark, str(tmp_path)), [FOREST], settings)
        return sum(
            path.stat().st_size for path in list_shuffle_files() - existing_files
        )

    assert (
        measure_shuffle_bytes(replace(SETTINGS, forest_trees=100, forest_depth=8))
        < measure_shuffle_bytes(SETTINGS) + 200_000
    )


def test_single_partition_nodes_are_split_locally_without_changing_trees(
    data, monkeypatch
):
    rows = trees.TrainingRows.of(data, 2, 32)
    estimator = replace(SETTINGS, forest_depth=7).estimator(FOREST)
    monkeypatch.setattr(forest, "GUIDE_DEPTH", 2)
    find_splits = forest._find_splits
    local_node_counts = []

    def spy_find_splits(training_rows, job, searches, min_leaf_rows):
        for blocks in training_rows.blocks.glom().collect():
            histogram = job[0].full_tally(
                training_rows.cells,
                with_bitsets(
                    training_rows.cells, in_batches(training_rows.cells, blocks)
                ),
                1,
            )
            partial_result = forest._Part.of(
                *histogram, searches[0].sizes, training_rows.cells, min_leaf_rows
            )
            local_node_counts.append(
                len(histogram[0]) - len(partial_result.tally.nodes)
            )
        return find_splits(training_rows, job, searches, min_leaf_rows)

    def find_splits_globally(training_rows, job, searches, min_leaf_rows):
        return find_splits(
            training_rows,
            job,
            [search._replace(sizes=0 * search.sizes) for search in searches],
            min_leaf_rows,
        )

    results = []
    for split_finder in (spy_find_splits, find_splits_globally):
        monkeypatch.setattr(forest, "_find_splits", split_finder)
        model = forest.fit_random_forest(data, estimator, 2, rows)
        results.append(
            (
                [(list(tree.cell), list(tree.value)) for tree in model.trees],
                model.importances,
            )
        )
    assert any(local_node_counts) and results[0] == results[1]
