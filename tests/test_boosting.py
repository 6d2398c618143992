"""Tests for gradient-boosted trees, using MLlib as the reference when subsampling is disabled."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD, SparkContext

from tests.support import (
    SMALL_ENSEMBLES,
    assert_same_rows,
    make_low_cardinality_dataset,
)
from tillcast.models import boosting, trees
from tillcast.models.layout import FeatureLayout
from tillcast.models.store import ModelStore
from tillcast.models.training import BOOSTED, build_design_matrix, train_models

SETTINGS = replace(SMALL_ENSEMBLES, boosting_depth=3, learning_rate=0.5)
NO_SUBSAMPLING_SETTINGS = replace(
    SETTINGS, boosting_row_share=1.0, boosting_input_share=1.0
)


@pytest.fixture(scope="module")
def data(spark):
    return make_low_cardinality_dataset(spark)


@pytest.fixture(scope="module")
def by_mllib(data):
    return NO_SUBSAMPLING_SETTINGS.estimator(BOOSTED).fit(build_design_matrix(data))


def test_matches_mllib_without_one_hot_encoding(
    spark, tmp_path, data, by_mllib, monkeypatch
):
    expected_df = by_mllib.transform(build_design_matrix(data)).select(
        "line_id", "prediction"
    )
    monkeypatch.delattr(FeatureLayout, "encode")
    monkeypatch.setattr(boosting, "STRIDE", 2)
    monkeypatch.setattr(boosting, "TALLY_CELLS", 1)
    model = train_models(
        data, ModelStore(spark, str(tmp_path)), [BOOSTED], NO_SUBSAMPLING_SETTINGS
    )[BOOSTED]
    assert_same_rows(
        model.score(data.train).select("line_id", "prediction"), expected_df
    )


def test_fit_is_independent_of_parallelism_and_unpersists_rdds(
    spark, data, monkeypatch
):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 50)
    cached_before = set(spark._jsc.getPersistentRDDs())
    node_values = []
    for parallelism in (1, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        node_values.append(
            [
                list(tree.value)
                for tree in boosting.fit_boosted_trees(
                    data, SETTINGS.estimator(BOOSTED), 4
                ).trees
            ]
        )
    assert (
        node_values[0] == node_values[1]
        and set(spark._jsc.getPersistentRDDs()) <= cached_before
    )


def test_rdd_count_does_not_grow_with_tree_depth(spark, data):
    sc = spark.sparkContext
    rows = trees.TrainingRows.of(data, 1, 32)
    rdd_counts = []
    for depth in (1, 4):
        start_rdd_id = sc.emptyRDD().id()
        boosting.fit_boosted_trees(
            data, replace(SETTINGS, boosting_depth=depth).estimator(BOOSTED), 1, rows
        )
        rdd_counts.append(sc.emptyRDD().id() - start_rdd_id)
    assert rdd_counts[0] == rdd_counts[1]
    assert sc.getLocalProperty(boosting.REQUEST_PROPERTY) is None


def test_two_stage_aggregation_matches_direct_aggregation_exactly(data, monkeypatch):
    estimator = replace(SETTINGS, boosting_rounds=1).estimator(BOOSTED)
    rows = trees.TrainingRows.of(data, 6, 32)
    direct_model = boosting.fit_boosted_trees(data, estimator, 6, rows)
    monkeypatch.setattr(boosting, "DIRECT_TASKS", 0)
    two_stage_model = boosting.fit_boosted_trees(data, estimator, 6, rows)
    assert [list(tree.value) for tree in two_stage_model.trees] == [
        list(tree.value) for tree in direct_model.trees
    ]


def test_nodes_split_only_on_sampled_features(data):
    stump_settings = replace(
        NO_SUBSAMPLING_SETTINGS,
        boosting_rounds=12,
        boosting_depth=1,
        learning_rate=1e-6,
    )
    root_splits = {}
    for fraction in (1.0, 0.3):
        model = boosting.fit_boosted_trees(
            data,
            replace(stump_settings, boosting_input_share=fraction).estimator(BOOSTED),
            1,
        )
        root_splits[fraction] = {tree.cell[0] for tree in model.trees[1:]}
    assert len(root_splits[1.0]) == 1 < len(root_splits[0.3])


def fit_tree_nodes(data, rows, settings=SETTINGS):
    model = boosting.fit_boosted_trees(data, settings.estimator(BOOSTED), 2, rows)
    return [(list(tree.cell), list(tree.value)) for tree in model.trees]


def test_speculative_root_split_saves_jobs_without_changing_trees(data, monkeypatch):
    rows = trees.TrainingRows.of(data, 2, 32)
    low_rate_settings = replace(SETTINGS, learning_rate=0.05)
    monkeypatch.setattr(
        boosting, "Frontier", frontier_spy := Mock(wraps=boosting.Frontier)
    )
    speculative_trees = fit_tree_nodes(data, rows, low_rate_settings)
    assert (
        frontier_spy.call_count
        <= len(speculative_trees) * low_rate_settings.boosting_depth - 2
    )
    monkeypatch.setattr(boosting, "GUESSED_SPLITS", 0)
    assert fit_tree_nodes(data, rows, low_rate_settings) == speculative_trees


def test_histograms_are_collected_only_when_accumulator_update_is_lost(
    data, monkeypatch
):
    rows = trees.TrainingRows.of(data, 2, 32)
    with monkeypatch.context() as patch:
        patch.delattr(RDD, "collect")
        expected_trees = fit_tree_nodes(data, rows)
    monkeypatch.setattr(
        boosting._PerTaskAccumulatorParam, "addInPlace", lambda _, acc, update: update
    )
    assert fit_tree_nodes(data, rows) == expected_trees
