"""Tests for quantiles, histograms, densities and correlations, using NumPy and pandas as the reference."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import make_history_from_amounts, column, make_df
from tillcast.operators.features import build_line_features
from tillcast.operators.quantiles import RANK_ERROR, exact_quantiles, sketch_quantiles
from tillcast.queries import analysis, preparation
from tillcast.sources.tables import ORDER_HISTORY

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.99, 1]
RNG = np.random.default_rng(7)
SAMPLES = {
    "single": [4.0],
    "mostly equal": [1.0] * 90 + [2.0, 3.0, 10.0],
    "both signs": [*RNG.normal(0, 100, 3000), 0.0, -0.0],
    "huge range": 10.0 ** RNG.uniform(-300, 300, 3000),
    "neighbouring doubles": 1 + RNG.integers(0, 30_000, 3000) * 2.0**-52,
}


def assert_within_rank_error(estimate, values, probability):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(math.floor((probability - RANK_ERROR) * count - 1), 0)
    max_rank = min(math.ceil((probability + RANK_ERROR) * count), count - 1)
    assert sorted_values[min_rank] <= estimate <= sorted_values[max_rank]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("sample", SAMPLES)
def test_exact_quantiles_use_linear_interpolation(spark, sample):
    actual = exact_quantiles(
        make_history_from_amounts(spark, SAMPLES[sample]), "amount", PROBABILITIES
    )
    np.testing.assert_allclose(
        actual, np.quantile(SAMPLES[sample], PROBABILITIES), rtol=1e-15
    )


def test_quantiles_apply_weights_and_ignore_null_and_non_finite_values(spark):
    weighted_df = make_df(
        spark,
        "value double, times bigint",
        [(1.0, 3), (5.0, 1), (None, 9), (math.nan, 9), (math.inf, 9)],
    )
    assert exact_quantiles(weighted_df, "value", [0.5, 0.75], weight="times") == [1, 2]


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    exact = analysis.amount_density(spark, data_dir).orderBy("point_no").toPandas()
    approximate = (
        analysis.approx_amount_density(spark, data_dir).orderBy("point_no").toPandas()
    )
    assert list(approximate.x) == list(exact.x)
    assert (
        approximate.density - exact.density
    ).abs().max() <= 0.01 * exact.density.max()


def test_approx_histogram_counts_are_exact_for_its_bin_edges(spark, data_dir):
    amounts = pd.read_parquet(ORDER_HISTORY.path(data_dir)).amount
    bins = analysis.approx_amount_histogram(spark, data_dir).orderBy("bin").toPandas()
    assert_within_rank_error(bins.cap[0], amounts, 0.99)
    assert bins.bin_start[0] == amounts.min()
    assert list(bins.orders) == list(
        np.histogram(amounts, [*bins.bin_start, math.inf])[0]
    )


def test_outlier_count_is_exact_for_approx_fences(spark, data_dir):
    amounts = preparation.clean_order_lines(spark, data_dir).toPandas().amount
    fences = preparation.approx_outlier_fences(spark, data_dir).first()
    assert_within_rank_error(fences.q1, amounts, 0.25)
    assert_within_rank_error(fences.q3, amounts, 0.75)
    assert fences.upper_fence == fences.q3 + 3 * (fences.q3 - fences.q1)
    assert fences.orders == len(amounts)
    assert fences.outliers == sum(
        ~amounts.between(fences.lower_fence, fences.upper_fence)
    )


def test_approx_queries_handle_empty_table(spark, empty_dir):
    assert preparation.approx_outlier_fences(spark, empty_dir).collect() == [
        (0, None, None, None, None, 0)
    ]
    for query in (
        analysis.approx_amount_histogram,
        analysis.approx_amount_density,
        analysis.approx_amount_quantiles,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_rejects_invalid_rank_error():
    with pytest.raises(ValueError, match="rank_error"):
        sketch_quantiles("amount", [0.5], rank_error=0)
