"""Queries for time series profiling and forecasting.

Daily series are keyed by category and state, and line-level series by state. Both also include an
``all`` series covering the full history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.forecasting import daily, lines, seasonality
from tillcast.forecasting.series import (
    CATEGORY_AND_STATE,
    expand_series_key,
    build_timeline,
)
from tillcast.models.dataset import Dataset
from tillcast.models.formulas import CHAMPION, ModelTable, build_linear_models
from tillcast.models.training import ENSEMBLES, FOREST, load_or_train
from tillcast.plans.forecast import forecast_series
from tillcast.plans.modelling import ensemble_forecast, forecast_timeline
from tillcast.queries.trained import daily_model_store, load_or_train_line_models
from tillcast.sources.scratch import checkpoint, new_scratch_path
from tillcast.sources.tables import MODEL_WEIGHTS, ORDER_HISTORY

_STATE = ("ship_state",)


def _profile_category_state_series(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    revenue = seasonality.series_revenue(
        ORDER_HISTORY.load(spark, data_dir), CATEGORY_AND_STATE
    )
    return expand_series_key(profile_fn(revenue), CATEGORY_AND_STATE)


def _load_category_state_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.series_days(
        ORDER_HISTORY.load(spark, data_dir), CATEGORY_AND_STATE
    )


def _load_saved_models(spark: SparkSession, data_dir: str) -> ModelTable:
    return build_linear_models(MODEL_WEIGHTS.load(spark, data_dir))


def recent_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent level and spread of daily revenue for each series."""
    return _profile_category_state_series(spark, data_dir, seasonality.recent_level)


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week seasonal index for each series."""
    return _profile_category_state_series(spark, data_dir, seasonality.weekday_index)


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-of-year seasonal index for each series."""
    return _profile_category_state_series(spark, data_dir, seasonality.month_index)


def capped_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent trend of each series, capped at 2% of its level per day."""
    return _profile_category_state_series(spark, data_dir, seasonality.capped_trend)


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent baseline revenue by day of week for each series."""
    return _profile_category_state_series(
        spark, data_dir, seasonality.seasonal_baseline
    )


def forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, state and quantity used as model inputs when forecasting each series."""
    return expand_series_key(
        seasonality.forecast_drivers(_load_category_state_days(spark, data_dir)),
        CATEGORY_AND_STATE,
    )


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model features for the day after each series ends."""
    return lines.compute_next_step_features(ORDER_HISTORY.load(spark, data_dir), _STATE)


def recent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 order lines of each series."""
    recent_lines = lines.get_recent_lines(ORDER_HISTORY.load(spark, data_dir), _STATE)
    return recent_lines.select("series", "recency", "line_id", "order_date", "amount")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast line amounts 30 days ahead with the trained ensembles, feeding back the forest's predictions."""
    history = ORDER_HISTORY.load(spark, data_dir)
    return ensemble_forecast(history, load_or_train_line_models(history, ENSEMBLES))


def ensemble_forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the last 60 order lines and both ensembles' 30 forecast steps into one timeline."""
    return forecast_timeline(
        ORDER_HISTORY.load(spark, data_dir), recursive_forecast(spark, data_dir)
    )


def recursive_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast line amounts 30 days ahead for each series with the champion model."""
    history = ORDER_HISTORY.load(spark, data_dir)
    forecast = lines.recursive_forecast(
        history, _load_saved_models(spark, data_dir), CHAMPION, _STATE
    )
    return forecast.select(
        "series", "step", "forecast_date", "qty", "category", "ship_state", "forecast"
    )


def order_lines_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each series' last 60 line amounts and 30 forecast amounts into one timeline."""
    history = ORDER_HISTORY.load(spark, data_dir)
    tails = checkpoint(lines.get_series_tails(history, _STATE))
    forecast = lines.recursive_forecast(
        history, _load_saved_models(spark, data_dir), CHAMPION, _STATE, tails=tails
    )
    return build_timeline(
        tails.filter(tails.recency <= lines.DISPLAY_HISTORY_ROWS), forecast, "amount"
    )


def blended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total daily revenue 30 days ahead with each trained ensemble, including seeded jitter."""
    history = ORDER_HISTORY.load(spark, data_dir)
    models = load_or_train_line_models(history, ENSEMBLES)
    return daily.blended_forecast(
        seasonality.series_days(history), models, ENSEMBLES
    ).drop("series", "lag_1")


def blended_forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue 30 days ahead for each series with the champion model, without jitter."""
    history = ORDER_HISTORY.load(spark, data_dir)
    weights = MODEL_WEIGHTS.load(spark, data_dir)
    return forecast_series(history, weights, new_scratch_path(spark, "forecast"))


def daily_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue 30 days ahead with a random forest trained on daily totals."""
    history = ORDER_HISTORY.load(spark, data_dir)
    forest = load_or_train(
        Dataset.of_category_days(history), daily_model_store(spark), [FOREST]
    )
    daily_df = seasonality.series_days(history, ["category"], overall=False)
    forecast = daily.blended_forecast(daily_df, forest, [FOREST], daily.WITHOUT_JITTER)
    return expand_series_key(forecast.drop("model_name", "jitter"), ["category"])


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each series' last 60 daily totals and 30 forecast values into one timeline."""
    daily_df = checkpoint(_load_category_state_days(spark, data_dir))
    forecast = daily.blended_forecast(
        daily_df, _load_saved_models(spark, data_dir), [CHAMPION], daily.WITHOUT_JITTER
    )
    timeline = daily.history_with_forecast(daily_df, forecast, [CHAMPION])
    return expand_series_key(
        timeline.drop("model_name", "position"), CATEGORY_AND_STATE
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' forecast error with its seasonal baseline error on the holdout period."""
    errors = daily.backtest(
        _load_category_state_days(spark, data_dir),
        _load_saved_models(spark, data_dir),
        [CHAMPION],
    )
    return expand_series_key(errors.drop("model_name"), CATEGORY_AND_STATE)
