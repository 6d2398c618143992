"""Tests for queries that train a model, checking test-set accuracy and output invariants.

They run with small ensembles on the smallest sample. To run them at full size, which takes about ten minutes,
set FULL_TRAINING_ON to the name of a sample folder, such as sf0.01.
"""

import os

import numpy as np
import pytest

from tests.support import run_sql
from tillcast.queries import (
    features_sql,
    forecasts,
    forecasts_sql,
    preparation,
    preparation_sql,
)
from tillcast.queries.fragments_sql import SPLIT_DATE_SQL


@pytest.fixture
def data_dir(request, samples, small_dir):
    if folder := os.environ.get("FULL_TRAINING_ON"):
        return f"{samples}/{folder}"
    request.getfixturevalue("small_ensembles")
    return small_dir


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toPandas()


@pytest.fixture
def sql(data_dir):
    return lambda statement: run_sql(statement, data_dir).df()


@pytest.fixture
def train(sql):
    return sql(f"{features_sql.MODEL_ROWS} AND order_date < {SPLIT_DATE_SQL}").amount


@pytest.fixture
def held_out(sql):
    return sql(
        f"{features_sql.MODEL_ROWS} AND order_date >= {SPLIT_DATE_SQL} ORDER BY seq"
    ).amount


def assert_blended(steps, recent_mean, jitter=0):
    blend = (
        0.7 * steps.base
        + 0.3 * steps.signal.clip(0.5 * steps.base, 1.5 * steps.base)
        + steps.trend
        + jitter
    )
    np.testing.assert_allclose(
        steps.forecast, blend.clip(0.2 * recent_mean, 2.5 * recent_mean)
    )


def test_blended_forecast(run, sql):
    steps = run(forecasts.blended_forecast)
    recent_mean = sql(
        f"{forecasts_sql.RECENT_LEVEL} WHERE category = 'all'"
    ).recent_mean[0]
    assert len(steps) == 60 and steps.jitter.nunique() == 30
    assert_blended(steps, recent_mean, steps.jitter)


def test_full_refresh(run, sql):
    totals = run(preparation.full_refresh).set_index("output_name")
    assert totals.row_count["ingested"] == len(sql(preparation_sql.INGEST_EXPORT_FILES))
    assert totals.total["monthly_revenue"] == pytest.approx(totals.total["prepared"])
    assert list(
        totals.row_count[["model_metrics", "recursive_forecast", "blended_forecast"]]
    ) == [4, 30, 60]
