"""Helpers for assigning series keys and combining history and forecasts into one timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import OVERALL
from tillcast.functions.arrays import make_struct

SERIES = ("series",)
CATEGORY_AND_STATE = ("category", "ship_state")

DEFAULT_HORIZON = 30


def overall_series_key(dimensions: Sequence[str]) -> Column:
    """Return the key of the overall series, which covers all rows."""
    return (
        make_struct(**dict.fromkeys(dimensions, F.lit(OVERALL)))
        if dimensions[1:]
        else F.lit(OVERALL)
    )


def with_series_key(
    df: DataFrame, dimensions: Sequence[str] = (), include_overall: bool = True
) -> DataFrame:
    """Add a ``series`` key from ``dimensions``. With ``include_overall``, also emit each row under ``all``.

    A row with a null dimension can belong only to the overall series. ``series`` is a struct for multiple
    dimensions, and a string otherwise.
    """
    overall_key = overall_series_key(dimensions)
    if not dimensions:
        return df.withColumn("series", overall_key)
    key = F.when(
        F.isnotnull(F.concat(*dimensions)),
        F.struct(*dimensions) if dimensions[1:] else F.col(dimensions[0]),
    )
    return df.withColumn(
        "series", F.explode(F.array(key, overall_key)) if include_overall else key
    ).dropna(subset="series")


def expand_series_key(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replace ``series`` with one leading column per dimension."""
    dimension_cols = (
        ["series.*"]
        if len(dimensions) > 1
        else [F.col("series").alias(name) for name in dimensions]
    )
    return df.select(
        *dimension_cols, *(name for name in df.columns if name != "series")
    )


def build_timeline(
    history: DataFrame,
    forecast: DataFrame,
    value_col: str,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Union recent ``history`` with ``forecast``, tagging rows by ``kind``. An existing forecast ``kind`` is kept.

    ``position`` is 0 on each series' last historical row, whose date is the ``cutover_date``.
    """
    actual_df = history.selectExpr(
        *keys,
        "1 - recency AS position",
        "order_date AS timeline_date",
        "'history' AS kind",
        value_col
    )
    kind_expr = "kind" if "kind" in forecast.columns else "'forecast'"
    forecast_df = forecast.selectExpr(
        *keys, "step", "forecast_date", kind_expr, "forecast"
    )
    cutover_date = F.max(F.when(F.col("position") == 0, F.col("timeline_date")))
    return actual_df.union(forecast_df).withColumn(
        "cutover_date", cutover_date.over(Window.partitionBy(*keys))
    )
