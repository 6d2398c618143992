"""Forecast daily revenue for multiple series with a saved linear model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.forecasting.daily import WITHOUT_JITTER, ForecastOptions, blended_forecast
from tillcast.forecasting.seasonality import series_days
from tillcast.forecasting.series import CATEGORY_AND_STATE, expand_series_key
from tillcast.models.formulas import CHAMPION, build_linear_models
from tillcast.sources.tables import write_table


def forecast_series(
    sales_df: DataFrame,
    weights_df: DataFrame,
    output_path: str,
    dimensions: Sequence[str] = CATEGORY_AND_STATE,
    model_name: str = CHAMPION,
    options: ForecastOptions = WITHOUT_JITTER,
) -> DataFrame:
    """Forecast each combination of ``dimensions`` and the overall total, overwriting ``output_path``."""
    models = build_linear_models(weights_df)
    models.require(model_name)
    forecast_df = blended_forecast(
        series_days(sales_df, dimensions), models, [model_name], options
    )
    output_df = forecast_df.select(
        "series", "step", "forecast_date", "base", "signal", "forecast"
    )
    return write_table(expand_series_key(output_df, dimensions), output_path)
