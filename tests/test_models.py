"""Tests for encoding, training, persistence and evaluation, using synthetic order lines with a known pricing rule."""

import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import (
    SMALL_ENSEMBLES,
    assert_same_rows,
    column,
    date_from_offset,
    make_df,
    history,
    reference_ols_predictions,
    rmse,
)
from tillcast.errors import EmptySplitError, InputError
from tillcast.forecasting.lines import get_default_inputs, recursive_forecast
from tillcast.models import training
from tillcast.models.dataset import SPLIT_DATE, Dataset, time_split
from tillcast.models.formulas import build_linear_models, extract_weights
from tillcast.models.layout import FeatureLayout
from tillcast.models.leakage import VARIANTS, compare_leakage
from tillcast.models.store import ModelStore, score_with_models
from tillcast.models.training import (
    ALL_MODELS,
    DEFAULT_SETTINGS,
    ENSEMBLES,
    FOREST,
    LINEAR,
    MAX_LINEAR_INPUTS,
    TREE,
    load_or_train,
    train_models,
)
from tillcast.operators.features import build_line_features

UNIT_PRICES = {"Socks": 100, "": 150, "Rain Jacket": 300, None: 200}


@pytest.fixture(scope="module")
def lines(spark):
    """Generate order lines with amount = qty * category price + noise. One state appears only in the test period."""
    rng = random.Random(0)
    rows = []
    for _ in range(1500):
        category = rng.choice(list(UNIT_PRICES))
        qty = rng.randint(1, 6)
        order_date = date_from_offset(rng.randrange(200))
        rows.append(
            {
                "order_date": order_date,
                "category": category,
                "qty": qty if rng.random() < 0.97 else None,
                "amount": qty * UNIT_PRICES[category] + rng.uniform(0, 20),
                "ship_state": rng.choice(
                    [
                        "NORTH",
                        "SOUTH",
                        None,
                        "NEW" if order_date >= SPLIT_DATE else "NORTH",
                    ]
                ),
                "segment": rng.choice(["B2B", "B2C"]),
            }
        )
    return history(spark, rows)


@pytest.fixture(scope="module")
def data(lines):
    return Dataset.of_lines(lines)


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def models(spark, data, store_dir):
    return train_models(data, ModelStore(spark, store_dir), settings=SMALL_ENSEMBLES)


def test_encoding_preserves_layout_with_unseen_labels_and_missing_columns(
    spark, tmp_path
):
    ddl = "qty int, lag_1 double, category string, ship_state string, segment string"
    train_df = make_df(
        spark, ddl, [(1, 1.0, "b", None, "B2C"), (1, 1.0, "a", None, "B2C")]
    )
    FeatureLayout.fit(train_df).save(spark, str(tmp_path))
    layout = FeatureLayout.load(spark, str(tmp_path))
    assert layout.names == ["qty", "lag_1", "category_a", "category_b", "segment_B2C"]
    new_df = make_df(
        spark,
        "id int, qty int, category string",
        [(1, 2, "a"), (2, None, "b"), (3, 3, "z"), (4, 0, None)],
    )
    encoded_df = layout.encode(new_df).withColumn(
        "features", vector_to_array("features")
    )
    assert column(encoded_df, "features", "id") == [
        [2, 0, 1, 0, 0],
        [0, 0, 0, 1, 0],
        [3, 0, 0, 0, 0],
        [0] * 5,
    ]


@pytest.mark.parametrize(
    ("split", "split_date"),
    [(time_split, date_from_offset(-1)), (Dataset.of_lines, date_from_offset(500))],
)
def test_empty_split_raises_error_with_split_date(lines, split, split_date):
    with pytest.raises(EmptySplitError, match=str(split_date)):
        split(lines, split_date)


def test_default_settings(spark):
    linear, tree, forest, boosted = map(DEFAULT_SETTINGS.estimator, ALL_MODELS)
    assert (linear.getSolver(), linear.getFitIntercept()) == ("normal", True)
    assert (tree.getMaxDepth(), tree.getMinInstancesPerNode()) == (8, 10)
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (200, 12, 5)
    assert (
        forest.getFeatureSubsetStrategy(),
        forest.getBootstrap(),
        forest.getSubsamplingRate(),
    ) == ("all", True, 1)
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), 2 * boosted.getStepSize()) == (
        1 + 300,
        6,
        0.05,
    )
    assert (boosted.getSubsamplingRate(), boosted.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )
    assert {model.getSeed() for model in (tree, forest, boosted)} == {42}


def test_ensembles_are_deterministic_across_core_counts(
    spark, tmp_path, monkeypatch, data
):
    monkeypatch.setattr(training, "TASK_OVERHEAD_ROWS", 100)
    predictions = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fitted = train_models(
            data, ModelStore(spark, f"{tmp_path}/{cores}"), ENSEMBLES, SMALL_ENSEMBLES
        )
        predictions.append(
            score_with_models(data.test, fitted.values()).select(
                "model_name", "line_id", "prediction"
            )
        )
    assert_same_rows(*predictions)
    assert fitted[FOREST].regressor.getNumTrees == SMALL_ENSEMBLES.forest_trees


def test_linear_regression_rejects_too_many_features(spark, tmp_path, data):
    wide_layout = FeatureLayout(
        data.layout.numeric,
        {"category": [f"category_{n}" for n in range(MAX_LINEAR_INPUTS)]},
    )
    with pytest.raises(InputError, match="at most 4,096 inputs"):
        train_models(
            replace(data, layout=wide_layout),
            ModelStore(spark, str(tmp_path)),
            [LINEAR],
        )


def test_exported_weights_reproduce_model_predictions(spark, data, models):
    exported_models = build_linear_models(extract_weights(spark, models[LINEAR]))
    actual = exported_models.attach_each(data.test, [LINEAR]).select(
        "line_id", exported_models.predict()
    )
    assert_same_rows(
        actual, models[LINEAR].score(data.test).select("line_id", "prediction")
    )


def test_leakage_metrics_match_reference_ols(lines):
    for row in compare_leakage(lines).collect():
        reference = reference_ols_predictions(
            build_line_features(lines, include_current=VARIANTS[row.variant])
        )
        train = reference.query("training")
        test = reference.query("not training and ship_state != 'NEW'")
        expected_rmse = rmse(train.amount, train.prediction), rmse(
            test.amount, test.prediction
        )
        assert row[1:] == pytest.approx(
            (len(train), len(test), *expected_rmse), rel=1e-5
        )


def test_held_out_targets_and_row_order_do_not_affect_training(
    spark, tmp_path, data, models
):
    amount = F.when(F.col("order_date") < SPLIT_DATE, F.col("amount")).otherwise(1.0)
    modified_data = Dataset.of_lines(
        data.rows.withColumn("amount", amount).repartition(3)
    )
    refitted = train_models(
        modified_data, ModelStore(spark, str(tmp_path)), [FOREST], SMALL_ENSEMBLES
    )[FOREST]
    assert_same_rows(refitted.score(data.test), models[FOREST].score(data.test))


def test_changed_data_or_settings_trigger_retraining(spark, tmp_path, data):
    store = ModelStore(spark, str(tmp_path))
    shallow = replace(SMALL_ENSEMBLES, tree_depth=2)
    modified_data = Dataset.of_lines(data.rows.withColumn("qty", F.col("qty") + 1))
    cases = [
        (data, SMALL_ENSEMBLES),
        (data, shallow),
        (modified_data, shallow),
        (modified_data, shallow),
    ]
    model_paths = [
        load_or_train(dataset, store, [TREE], settings)[TREE].path
        for dataset, settings in cases
    ]
    assert len(set(model_paths)) == 3 and model_paths[2] == model_paths[3]


def test_tree_forecast_converges_exactly_in_fewer_iterations_than_steps(
    lines, models, monkeypatch
):
    score_spy = Mock(wraps=models[FOREST].score)
    monkeypatch.setattr(models[FOREST], "score", score_spy)
    forecast_df = recursive_forecast(lines, models, FOREST, ["ship_state"])
    assert score_spy.call_count < 30

    rescored = score_spy(forecast_df).orderBy("series", "step").toPandas()
    assert len(rescored) == 4 * 30 and list(rescored.prediction) == list(
        rescored.forecast
    )
    assert list(rescored.lag_1[rescored.step > 1]) == list(
        rescored.forecast[rescored.step < 30]
    )


def test_forest_learns_weekly_seasonality_of_daily_revenue(spark, tmp_path):
    sales = [
        {
            "order_date": date_from_offset(n),
            "category": category,
            "amount": level * (3.0 if n % 7 >= 5 else 1.0),
        }
        for n in range(200)
        for category, level in (("Socks", 100), ("Scarf", 700), (None, 5))
    ]
    daily_data = Dataset.of_category_days(history(spark, sales))
    forest = train_models(
        daily_data, ModelStore(spark, str(tmp_path)), [FOREST], SMALL_ENSEMBLES
    )[FOREST]
    scored = forest.score(daily_data.test).toPandas()
    np.testing.assert_allclose(scored.prediction, scored.revenue, rtol=0.05)
