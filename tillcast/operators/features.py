"""Calendar, lag, rolling and exponentially weighted features. Window frames are row-based, not date-based.

A numbered sequence is split into fixed-size blocks. Each block also gets a copy of all earlier rows that
can still affect it; the size of this overlap depends on the range of the values. Windows partitioned by
block therefore give the same results as a single window over the whole sequence.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import (
    CALENDAR_FEATURES,
    LAGS,
    ROLLING_MEANS,
    ROLLING_STD_ROWS,
    SEQUENCE_FEATURES,
    WARMUP_ROWS,
)
from tillcast.functions.dates import calendar_features
from tillcast.functions.trailing import (
    EWM_ALPHA,
    EWM_DECAY,
    MAX_LOOKBACK_ROWS,
    apply_decay,
    ewm_lookback_rows,
)
from tillcast.operators.ordering import select_trailing_days, add_row_numbers

# The powers of EWM_DECAY across a block stay between 1e-65 and 1e65. Magnitudes of 1 or more are divided by
# BAND_SCALE and smaller ones multiplied by it, so applying those powers cannot overflow or underflow a double.
BLOCK_ROWS = 1024
BAND_SCALE = 2.0**512

_HOME_BLOCK = f"(seq - 1) div {BLOCK_ROWS}"


def compute_lookback_rows(df: DataFrame, value_col: str = "amount") -> int:
    """Compute `ewm_lookback_rows` for a column in a single scan."""
    return ewm_lookback_rows(
        *df.agg(F.min(F.abs(value_col)), F.max(F.abs(value_col))).first()
    )


def _assign_overlapping_blocks(
    df: DataFrame, by: Sequence[str], lookback_rows: int
) -> tuple[DataFrame, WindowSpec]:
    """Assign rows to overlapping blocks. Overlap rows are clamped to the position just before the block.

    ``_early`` is a row's distance before that position; ``_decay`` is its clamped decay from the block midpoint.
    """
    block_ids = F.expr(
        f"sequence({_HOME_BLOCK}, (seq - 1 + {lookback_rows}) div {BLOCK_ROWS})"
    )
    position = F.expr(f"seq - _block * {BLOCK_ROWS}")
    midpoint_offset = F.greatest(position, F.lit(0)) - BLOCK_ROWS // 2
    blocks_df = df.withColumn("_block", F.explode(block_ids)).withColumns(
        {
            "_early": F.greatest(-position, F.lit(0)),
            "_decay": F.pow(EWM_DECAY, midpoint_offset),
        }
    )
    return blocks_df, Window.partitionBy("_block", *by).orderBy("seq")


def _drop_overlap_rows(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.filter(f"_block = {_HOME_BLOCK}").drop(
        "_block", "_early", "_decay"
    )


def _decayed_sum(term: Column, window: WindowSpec, offset: int = 0) -> Column:
    """Return the sum over i of ``EWM_DECAY ** i`` times the term lagged by ``offset + i`` rows.

    Dividing each term by its row's decay turns the recurrence into a plain running sum.
    """
    extra_lag = F.col("_early")
    decay = F.col("_decay")
    term = F.when(extra_lag > 0, apply_decay(term, extra_lag)).otherwise(term)

    def sum_band(in_band: Column, scale: float) -> Column:
        scaled = F.when(in_band, term * scale / decay).otherwise(0.0)
        running_sum = F.sum(scaled).over(
            window.rowsBetween(Window.unboundedPreceding, -offset)
        )
        return running_sum * (decay / EWM_DECAY**offset) / scale

    return sum_band(F.abs(term) >= 1, 1 / BAND_SCALE) + sum_band(
        F.abs(term) < 1, BAND_SCALE
    )


def _ewm_mean(value_col: str, window: WindowSpec, offset: int = 0) -> Column:
    """Return the exponentially weighted mean with smoothing factor ``EWM_ALPHA``, seeded with the first value."""
    return _decayed_sum(
        F.col(value_col) * F.when(F.col("seq") == 1, 1.0).otherwise(EWM_ALPHA),
        window,
        offset,
    )


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add the six calendar features derived from ``order_date``."""
    return df.withColumns(calendar_features(F.col("order_date")))


def add_sequence_features(
    numbered_df: DataFrame,
    by: Sequence[str] = (),
    value_col: str = "amount",
    include_current: bool = True,
    population_std: bool = False,
    memory: int | None = None,
) -> DataFrame:
    """Add the seven sequence features. ``seq`` must be consecutive within each ``by`` group.

    A feature is null until it has enough history. With ``include_current``, the rolling and smoothed
    features include the current row's value, causing target leakage in any model that predicts it.
    ``memory`` is the lookback in rows; if omitted, it is computed with `compute_lookback_rows`.
    """
    offset = 0 if include_current else 1
    blocks_df, window = _assign_overlapping_blocks(
        numbered_df, by, memory or compute_lookback_rows(numbered_df, value_col)
    )

    def apply_rolling(statistic: Column, size: int) -> Column:
        return F.when(
            F.col("seq") >= size + offset,
            statistic.over(window.rowsBetween(1 - size - offset, -offset)),
        )

    stddev = F.stddev_pop(value_col) if population_std else F.stddev_samp(value_col)
    features_df = blocks_df.withColumns(
        {
            **{name: F.lag(value_col, lag).over(window) for name, lag in LAGS.items()},
            **{
                name: apply_rolling(F.avg(value_col), size)
                for name, size in ROLLING_MEANS.items()
            },
            "rolling_std_7": apply_rolling(stddev, ROLLING_STD_ROWS),
            "ewm_7": _ewm_mean(value_col, window, offset),
        }
    )
    return _drop_overlap_rows(features_df)


def add_ewm_columns(
    numbered_df: DataFrame, by: Sequence[str] = (), value_col: str = "amount"
) -> DataFrame:
    """Add the unadjusted and adjusted exponentially weighted means.

    ``ewm_unadjusted`` is the recurrence seeded with the first value. ``ewm_adjusted`` is normalized by the
    cumulative weight, so the first value gets no extra weight.
    """
    blocks_df, window = _assign_overlapping_blocks(
        numbered_df, by, compute_lookback_rows(numbered_df, value_col)
    )
    adjusted = _decayed_sum(F.col(value_col) * EWM_ALPHA, window) / (
        1 - F.pow(EWM_DECAY, "seq")
    )
    return _drop_overlap_rows(
        blocks_df.withColumns(
            {"ewm_unadjusted": _ewm_mean(value_col, window), "ewm_adjusted": adjusted}
        )
    )


def drop_warmup(numbered_df: DataFrame) -> DataFrame:
    """Drop each sequence's warm-up rows, which have incomplete features and only provide history for later rows."""
    return numbered_df.filter(F.col("seq") > WARMUP_ROWS)


def build_line_features(
    lines_df: DataFrame,
    tie_breaker: str = "line_id",
    include_current: bool = True,
    memory: int | None = None,
) -> DataFrame:
    """Add ``seq`` and all thirteen features to order lines as a single sequence, dropping the warm-up rows."""
    memory = memory or compute_lookback_rows(lines_df)
    features_df = add_sequence_features(
        add_row_numbers(lines_df, tie_breaker),
        include_current=include_current,
        memory=memory,
    )
    return add_calendar_features(drop_warmup(features_df))


def ensure_features(lines_df: DataFrame, include_current: bool = True) -> DataFrame:
    """Return a prepared table unchanged, or apply `build_line_features` if there is no ``seq`` column."""
    return (
        lines_df
        if "seq" in lines_df.columns
        else build_line_features(lines_df, include_current=include_current)
    )


def build_features_since(lines_df: DataFrame, start_date: date) -> DataFrame:
    """Apply `ensure_features` to lines on or after ``start_date``, including only the required lookback dates.

    ``seq`` preserves row order, but may not count from the start of the full history.
    """
    order_date = F.col("order_date")
    prior_days_df = (
        lines_df.filter(order_date < start_date)
        .groupBy(order_date)
        .agg(F.count("*").alias("orders"))
    )
    lookback_start = (
        select_trailing_days(prior_days_df, compute_lookback_rows(lines_df), by=())
        .agg(F.min(order_date))
        .first()[0]
    )
    return ensure_features(
        lines_df.filter(order_date >= (lookback_start or start_date))
    ).filter(order_date >= start_date)


def build_daily_features(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build features for each group's daily ``revenue`` from prior days only, matching the daily forecast."""
    numbered_df = daily_df.withColumn(
        "seq", F.row_number().over(Window.partitionBy(*by).orderBy("order_date"))
    )
    # With one row per day these sequences are short, so computing a tighter lookback would save nothing.
    features_df = add_sequence_features(
        numbered_df,
        by,
        "revenue",
        include_current=False,
        population_std=True,
        memory=MAX_LOOKBACK_ROWS,
    )
    complete_df = add_calendar_features(drop_warmup(features_df))
    return complete_df.select(
        *by, "order_date", "revenue", *CALENDAR_FEATURES, *SEQUENCE_FEATURES
    )
