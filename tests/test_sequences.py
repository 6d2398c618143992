"""Tests for row numbering and sequence features against a Python reference computed over the full sequence."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    EXTREME_SEQUENCES,
    make_history_from_amounts,
    column,
    date_from_offset,
    history,
)
from tillcast.columns import CALENDAR_FEATURES, SEQUENCE_FEATURES
from tillcast.forecasting.lines import get_default_inputs
from tillcast.operators import features, movement
from tillcast.operators.ordering import renumber_rows, get_latest_rows, add_row_numbers

ID_PATTERNS = {
    "dense": list(range(-200, 200)),
    "clustered": [-(2**63), *range(10**15, 10**15 + 398), 2**63 - 1],
    "exponential": [
        sign * (2**power + step)
        for sign in (-1, 1)
        for power in range(10, 60)
        for step in range(4)
    ],
}


def make_date_skewed_lines(ids):
    """Generate order lines in random order, with most on a single date."""
    rng = random.Random(0)
    return [
        {
            "line_id": line_id,
            "order_date": date_from_offset(rng.choice([0, 5, 5, 5, 9])),
            "category": rng.choice(["A", "B", None]),
        }
        for line_id in rng.sample(ids, len(ids))
    ]


def get_chronological_ids(lines):
    return [
        line["line_id"]
        for line in sorted(
            lines, key=lambda line: (line["order_date"], line["line_id"])
        )
    ]


@pytest.mark.parametrize("pattern", ID_PATTERNS)
def test_row_numbering_handles_skewed_date_with_small_buckets(spark, pattern):
    lines = make_date_skewed_lines(ID_PATTERNS[pattern])
    numbered_df = add_row_numbers(
        history(spark, lines), "line_id", cell_rows=60
    ).select("seq", "line_id")
    assert sorted(numbered_df.collect()) == list(
        enumerate(get_chronological_ids(lines), 1)
    )


def test_groups_are_numbered_independently_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(movement, "MAX_BROADCAST_BYTES", 0)
    lines = make_date_skewed_lines(ID_PATTERNS["dense"])
    numbered_rows = add_row_numbers(
        history(spark, lines), "line_id", ["category"], start=0, cell_rows=30
    ).collect()
    for category in ("A", "B", None):
        expected = get_chronological_ids(
            line for line in lines if line["category"] == category
        )
        actual = sorted(
            (row.seq, row.line_id) for row in numbered_rows if row.category == category
        )
        assert actual == list(enumerate(expected))


def test_renumbering_removes_gaps_across_buckets(spark):
    sparse_df = spark.range(50).selectExpr("id", "id * id * 997 AS seq")
    assert column(renumber_rows(sparse_df), "seq", "id") == list(range(50))


def test_latest_rows_span_multiple_dates(spark):
    lines = make_date_skewed_lines(ID_PATTERNS["dense"])
    latest_df = get_latest_rows(history(spark, lines), 150, "line_id")
    assert (
        column(latest_df, "line_id", "recency")
        == get_chronological_ids(lines)[::-1][:150]
    )


def test_calendar_features_use_iso_weeks_starting_on_monday(spark):
    new_year_df = features.add_calendar_features(
        history(spark, [{"order_date": date(2022, 1, 1)}])
    )
    assert new_year_df.select(*CALENDAR_FEATURES).first() == (1, 5, 52, 1, 1, 1)


def test_first_thirty_rows_are_used_only_for_warmup(spark):
    features_df = (
        features.build_line_features(make_history_from_amounts(spark, range(1, 36)))
        .orderBy("seq")
        .select("seq", *SEQUENCE_FEATURES)
    )
    first_row, *remaining_rows = features_df.collect()
    assert first_row == pytest.approx((31, 30, 24, 1, 28, 16.5, 2.160247, 28.000536))
    assert len(remaining_rows) == 4


@pytest.fixture(scope="module")
def long_series():
    """Generate amounts spanning several blocks, with an extreme outlier just before a block boundary."""
    values = np.random.default_rng(1).uniform(1, 1000, 2 * features.BLOCK_ROWS + 500)
    values[features.BLOCK_ROWS - 100] = 1e15
    return pd.Series(values)


@pytest.mark.parametrize("include_current", [True, False])
def test_blockwise_features_match_global_window(spark, long_series, include_current):
    numbered_df = add_row_numbers(
        make_history_from_amounts(spark, long_series).repartition(5), "line_id"
    )
    actual = (
        features.add_sequence_features(numbered_df, include_current=include_current)
        .orderBy("seq")
        .toPandas()
    )
    window_input = long_series if include_current else long_series.shift()
    expected = {
        "lag_30": long_series.shift(30),
        "rolling_mean_30": window_input.rolling(30).apply(np.mean, raw=True),
        "rolling_std_7": window_input.rolling(7).apply(
            lambda window: window.std(ddof=1), raw=True
        ),
        "ewm_7": window_input.ewm(alpha=0.25, adjust=False).mean(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, rtol=1e-12, err_msg=name)


def test_adjusted_and_unadjusted_ewm_match_pandas(spark, long_series):
    actual = (
        features.add_ewm_columns(
            add_row_numbers(make_history_from_amounts(spark, long_series), "line_id")
        )
        .orderBy("seq")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual.ewm_unadjusted,
        long_series.ewm(alpha=0.25, adjust=False).mean(),
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        actual.ewm_adjusted, long_series.ewm(alpha=0.25).mean(), rtol=1e-12
    )


@pytest.mark.parametrize("spike", EXTREME_SEQUENCES)
def test_ewm_matches_pandas_for_extreme_finite_amounts(spark, spike):
    values = pd.Series(EXTREME_SEQUENCES[spike])
    lines = make_history_from_amounts(spark, values)
    actual = (
        features.add_ewm_columns(add_row_numbers(lines, "line_id"))
        .orderBy("seq")
        .toPandas()
    )
    unadjusted, adjusted = (
        values.div(4).ewm(alpha=0.25, adjust=adjust).mean() * 4
        for adjust in (False, True)
    )
    np.testing.assert_allclose(actual.ewm_unadjusted, unadjusted, rtol=1e-12)
    np.testing.assert_allclose(actual.ewm_adjusted, adjusted, rtol=1e-12)
    np.testing.assert_allclose(
        get_default_inputs(lines)["ewm_7"], adjusted.iloc[-1], rtol=1e-12
    )
    last_row = features.build_features_since(
        lines, date_from_offset(len(values) - 1)
    ).first()
    np.testing.assert_allclose(last_row.ewm_7, unadjusted.iloc[-1], rtol=1e-12)
