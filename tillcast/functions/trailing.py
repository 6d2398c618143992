"""Next-step lag, rolling and exponentially weighted mean (EWM) features from a compact sequence summary.

The aggregate functions expect a ``recency`` column that ranks each group's rows from newest (1) to oldest.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import LAGS, ROLLING_MEANS, ROLLING_STD_ROWS, WARMUP_ROWS
from tillcast.functions.arrays import array_mean, array_std, bind, last_n, make_struct

EWM_SPAN = 7
EWM_ALPHA = 2 / (EWM_SPAN + 1)
EWM_DECAY = 1 - EWM_ALPHA

# The precision of a double, plus guard bits for rounding error.
SIGNIFICANT_BITS = 53 + 11


def ewm_lookback_rows(min_value: float | None, max_value: float | None) -> int:
    """Return the lookback, in rows, needed for full-precision features when all values lie in the given range.

    The EWM is at least ``min_value``, and all values more than n rows back together contribute at most
    ``max_value * EWM_DECAY ** n``. Typical amounts need about 200 rows.
    """
    if not max_value:
        return WARMUP_ROWS
    dynamic_range_bits = math.log2(min(max_value, sys.float_info.max)) - math.log2(
        min_value or math.ulp(0.0)
    )
    return math.ceil((dynamic_range_bits + SIGNIFICANT_BITS) / -math.log2(EWM_DECAY))


# Worst-case lookback, sufficient for any future values: about 5,200 rows.
MAX_LOOKBACK_ROWS = ewm_lookback_rows(0.0, math.inf)


def apply_decay(value: Column, steps: Column) -> Column:
    """Multiply ``value`` by ``EWM_DECAY ** steps``, split into four factors to avoid premature underflow."""
    factor = F.pow(F.lit(EWM_DECAY), steps / 4)
    return value * factor * factor * factor * factor


def last_values(value: Column, count: int) -> Column:
    """Aggregate function: collect the last ``count`` values into an array, oldest first, including nulls."""
    recency = F.col("recency")
    entries = F.collect_list(
        F.when(recency <= count, make_struct(recency=recency, value=value))
    )
    return F.sort_array(entries, asc=False)["value"]


def decayed_sum(value: Column) -> Column:
    """Aggregate function: sum values with the EWM weights ``EWM_ALPHA * EWM_DECAY ** (recency - 1)``."""
    return F.sum(apply_decay(value * EWM_ALPHA, F.col("recency") - 1))


def extend_decayed_sum(total: Column, values: Column) -> Column:
    """Update a `decayed_sum` with an array of subsequent values."""
    return F.aggregate(values, total, lambda acc, x: acc * EWM_DECAY + x * EWM_ALPHA)


def trailing_features(
    values: Column, missing_lag: Column, population_std: bool
) -> dict[str, Column]:
    """Return lags and rolling statistics ending at the last element of ``values``.

    If the array is shorter than a rolling window, all values are used. Out-of-range lags default to
    ``missing_lag``.
    """
    lags = {
        name: F.try_element_at(values, F.lit(-offset)) for name, offset in LAGS.items()
    }
    return {
        **{name: F.coalesce(lag, missing_lag) for name, lag in lags.items()},
        **{
            name: bind(last_n(values, window_size), array_mean)
            for name, window_size in ROLLING_MEANS.items()
        },
        "rolling_std_7": bind(
            last_n(values, ROLLING_STD_ROWS),
            lambda window: array_std(window, population_std),
        ),
    }
