"""Additive aggregates of order lines.

Reports accept either order lines or the totals produced here as ``sales_df``. A job that runs many reports
pre-aggregates the lines once with `daily_totals` and passes the result to each report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS
from tillcast.functions.numeric import money_sum

DAILY_KEYS = ("order_date", *LABEL_COLUMNS)
MEASURES = ("revenue", "orders", "units", "orders_with_qty")


def as_totals(sales_df: DataFrame) -> DataFrame:
    """Add measure columns to each order line. Already aggregated input is returned unchanged."""
    if "revenue" in sales_df.columns:
        return sales_df
    measures = {"revenue": F.col("amount"), "orders": F.lit(1)}
    if "qty" in sales_df.columns:
        measures |= {
            "units": F.col("qty"),
            "orders_with_qty": F.isnotnull("qty").cast("int"),
        }
    return sales_df.withColumns(measures)


def _get_measure_columns(totals_df: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in totals_df.columns]


def aggregate_totals(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each measure grouped by ``keys``. Null keys form their own group."""
    totals_df = as_totals(sales_df)
    counts = (
        F.sum(name).alias(name)
        for name in _get_measure_columns(totals_df)
        if name != "revenue"
    )
    return totals_df.groupBy(*keys).agg(
        money_sum(F.col("revenue")).alias("revenue"), *counts
    )


def daily_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate by date, category, state and segment. The output size does not grow with order volume."""
    return (
        sales_df
        if "revenue" in sales_df.columns
        else aggregate_totals(sales_df, DAILY_KEYS)
    )


def label_totals(
    sales_df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute totals for each ``dimension`` and ``label`` in a single aggregation."""
    totals_df = as_totals(sales_df)
    unpivoted_df = totals_df.unpivot(
        [*by, *_get_measure_columns(totals_df)], list(dimensions), "dimension", "label"
    )
    return aggregate_totals(unpivoted_df, [*by, "dimension", "label"])
