"""Recursive forecasts of order-line amounts, where each prediction is an input to the next step."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    CALENDAR_FEATURES,
    FEATURE_DDL,
    LABEL_COLUMNS,
    SEQUENCE_FEATURES,
    WARMUP_ROWS,
)
from tillcast.forecasting.series import DEFAULT_HORIZON, SERIES, with_series_key
from tillcast.forecasting.stepping import Models, Recursion
from tillcast.functions.arrays import array_mean, array_sum, bind, last_n, make_struct
from tillcast.functions.dates import calendar_features
from tillcast.functions.labels import CONSUMER
from tillcast.functions.numeric import ranking_key
from tillcast.functions.trailing import (
    decayed_sum,
    extend_decayed_sum,
    last_values,
    trailing_features,
)
from tillcast.operators.features import compute_lookback_rows
from tillcast.operators.ordering import get_latest_rows
from tillcast.operators.revenue import TOP_LABEL_COLUMNS
from tillcast.operators.totals import label_totals, aggregate_totals

# Number of recent lines displayed before a forecast, and number averaged for its quantity feature.
DISPLAY_HISTORY_ROWS = 60
QUANTITY_WINDOW_ROWS = 7

NEXT_STEP_DDL = f"next_date date, {FEATURE_DDL}"

_STEP_FIELDS = (
    f"step int, forecast_date date, {FEATURE_DDL}, qty double, "
    "category string, ship_state string, segment string, forecast double"
)


def get_recent_lines(
    lines: DataFrame, dimensions: Sequence[str] = (), count: int = DISPLAY_HISTORY_ROWS
) -> DataFrame:
    """Return the latest ``count`` lines per series. ``recency`` is 1 for the most recent line."""
    return get_latest_rows(with_series_key(lines, dimensions), count, "line_id", SERIES)


def get_series_tails(lines: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Return enough recent lines per series for both display and next-step feature computation."""
    return get_recent_lines(
        lines, dimensions, max(compute_lookback_rows(lines), DISPLAY_HISTORY_ROWS)
    )


def _build_series_state(tails: DataFrame) -> DataFrame:
    """Aggregate recent lines into one row per series with the state needed for next-step features."""
    return tails.groupBy(*SERIES).agg(
        F.max("order_date").alias("last_date"),
        last_values(F.col("amount"), WARMUP_ROWS).alias("amounts"),
        last_values(F.col("qty"), QUANTITY_WINDOW_ROWS).alias("quantities"),
        decayed_sum(F.col("amount")).alias("decayed_amount"),
        decayed_sum(F.lit(1.0)).alias("decayed_count"),
        *(
            F.min_by(label, "recency").alias(f"last_{label}")
            for label in TOP_LABEL_COLUMNS
        ),
    )


def _build_step_features(forecast_date: Column, forecasts: Column) -> dict[str, Column]:
    """Build the thirteen features for ``forecast_date`` from the series history extended with ``forecasts``."""
    amounts = F.concat("amounts", forecasts)
    total_weight = extend_decayed_sum(
        F.col("decayed_count"), F.array_repeat(F.lit(1.0), F.size(forecasts))
    )
    return {
        **calendar_features(forecast_date),
        **trailing_features(
            amounts, missing_lag=array_mean(amounts), population_std=False
        ),
        "ewm_7": extend_decayed_sum(F.col("decayed_amount"), forecasts) / total_weight,
    }


def compute_next_step_features(
    lines: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Compute each series' calendar and sequence features for the day after its last line."""
    next_date = F.date_add("last_date", 1)
    features = _build_step_features(next_date, F.array().cast("array<double>"))
    return _build_series_state(get_series_tails(lines, dimensions)).select(
        *SERIES,
        next_date.alias("next_date"),
        *(value.alias(name) for name, value in features.items()),
    )


def get_default_inputs(lines: DataFrame) -> dict[str, float | date | None]:
    """Return ``next_date`` and its thirteen features for the overall history, or all None values if it is empty."""
    row = compute_next_step_features(lines).first()
    return {
        name: row[name] if row else None
        for name in ("next_date", *CALENDAR_FEATURES, *SEQUENCE_FEATURES)
    }


def _with_label_revenues(
    series_state: DataFrame, lines: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add, for category and state, the revenue of the last line's label and the ranking key of the top other label.

    Forecast revenue accrues only to the last line's labels, so only these two candidates can rank first.
    """
    totals = label_totals(
        with_series_key(aggregate_totals(lines, LABEL_COLUMNS), dimensions),
        list(TOP_LABEL_COLUMNS),
        SERIES,
    )
    label, revenue = F.col("label"), F.col("revenue")
    agg_exprs = []
    for name in TOP_LABEL_COLUMNS:
        is_candidate = (F.col("dimension") == name) & label.isNotNull()
        is_last_label = label.eqNullSafe(F.col(f"last_{name}"))
        agg_exprs.append(
            F.sum(F.when(is_candidate & is_last_label, revenue)).alias(f"own_{name}")
        )
        agg_exprs.append(
            F.min(
                F.when(is_candidate & ~is_last_label, ranking_key(label, revenue))
            ).alias(f"rival_{name}")
        )
    return (
        totals.join(series_state, "series")
        .groupBy(*series_state.columns)
        .agg(*agg_exprs)
    )


def _top_revenue_label(name: str, forecasts: Column) -> Column:
    last_label_key = ranking_key(
        F.col(f"last_{name}"), F.col(f"own_{name}") + array_sum(forecasts)
    )
    return F.least(
        F.when(F.isnotnull(f"last_{name}"), last_label_key), f"rival_{name}"
    )["label"]


def recursive_forecast(
    lines: DataFrame,
    models: Models,
    model_name: str,
    dimensions: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    tails: DataFrame | None = None,
) -> DataFrame:
    """Forecast one line per day for every series, including the model inputs in each output row.

    Each step uses the mean quantity of the last seven lines and the highest-revenue labels. The series is
    then extended with a copy of its last line, with the forecast as its amount. Pass the result of
    `get_series_tails` as ``tails`` to avoid recomputing it.
    """

    def build_inputs(step: Column, forecasts: Column) -> Column:
        forecast_date = F.date_add("last_date", step)
        quantities = F.concat(
            "quantities", F.array_repeat(F.element_at("quantities", -1), step - 1)
        )
        return make_struct(
            step=step,
            forecast_date=forecast_date,
            **_build_step_features(forecast_date, forecasts),
            qty=F.zeroifnull(
                bind(
                    F.array_compact(last_n(quantities, QUANTITY_WINDOW_ROWS)),
                    array_mean,
                )
            ),
            **{name: _top_revenue_label(name, forecasts) for name in TOP_LABEL_COLUMNS},
            segment=F.lit(CONSUMER),
        )

    recursion = Recursion(
        horizon,
        _STEP_FIELDS,
        build_inputs,
        lambda inputs, amount: inputs.withField("forecast", amount),
    )
    series_state = _build_series_state(
        get_series_tails(lines, dimensions) if tails is None else tails
    )
    return recursion.run(
        _with_label_revenues(series_state, lines, dimensions), models, [model_name]
    ).drop("model_name")
