"""Tests for revenue reports and filters, using hand-written order lines."""

from datetime import date

import pytest

from tests.support import assert_same_rows, column, date_from_offset, history
from tillcast.operators import revenue
from tillcast.operators.totals import daily_totals
from tillcast.sources.tables import ORDER_HISTORY


def test_moving_average_counts_only_observed_days(spark):
    lines = history(
        spark,
        [{"order_date": date_from_offset(2 * n), "amount": n + 1.0} for n in range(7)],
    )
    assert column(revenue.daily_trend(lines), "moving_average_7", "order_date") == [
        None
    ] * 6 + [4]


def test_pivot_fills_zeros_and_omits_empty_months(spark):
    lines = history(
        spark,
        [
            {"category": "B", "order_date": date(2022, 3, 1), "amount": 5.0},
            {"category": "A", "order_date": date(2022, 1, 1), "amount": 10.0},
            {"category": "C", "order_date": date(2022, 2, 1), "amount": 1.0},
        ],
    )
    pivoted_df = revenue.pivot_by_month(revenue.category_month_matrix(lines, count=2))
    assert pivoted_df.columns == ["category", "2022-01", "2022-03"]
    assert pivoted_df.collect() == [("A", 10, 0), ("B", 0, 5)]


def test_ranking_breaks_ties_by_label_despite_floating_point_error(spark):
    sales = [("B", 0.1), ("B", 0.2), ("A", 0.3), ("C", 0.25), (None, 9.0)]
    lines = history(
        spark, [{"category": category, "amount": amount} for category, amount in sales]
    )
    assert column(
        revenue.top_labels(lines, "category"), "category", "revenue_rank"
    ) == ["A", "B", "C"]
    assert revenue.sales_kpis(lines).first() == pytest.approx(
        (9.85, 5, 1.97, "A", "NORTH")
    )


def test_ranking_detects_small_differences_between_large_totals(spark):
    sales = [("A", 1e13), ("A", 1.0), ("B", 1e13), ("B", 4.0), ("C", 1e300)]
    lines = history(
        spark, [{"category": category, "amount": amount} for category, amount in sales]
    )
    assert column(
        revenue.top_labels(lines, "category"), "category", "revenue_rank"
    ) == ["C", "B", "A"]


def test_daily_profile_returns_most_frequent_labels_and_mean_non_null_quantity(spark):
    sales = [
        ("B", None, 1, 10.0),
        ("B", None, 4, 20.0),
        ("A", "SOUTH", None, 500.0),
        (None, "EAST", 1, 5.0),
    ]
    column_names = ("category", "ship_state", "qty", "amount")
    lines = history(
        spark,
        [
            {"order_date": date_from_offset(5), **dict(zip(column_names, line))}
            for line in sales
        ],
    )
    assert revenue.daily_profile(lines).collect() == [
        (date_from_offset(5), 535, 2, "B", "EAST", 5, 1)
    ]


@pytest.mark.parametrize(
    "report", [revenue.weekday_average, revenue.monthly_totals, revenue.sales_kpis]
)
def test_reports_match_for_order_lines_and_daily_totals(spark, odd_dir, report):
    lines = ORDER_HISTORY.load(spark, odd_dir)
    assert_same_rows(report(daily_totals(lines)), report(lines))
