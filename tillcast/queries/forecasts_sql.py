"""DuckDB reference SQL for the time series and forecast queries that require no training."""

from tillcast.queries.analysis_sql import most_frequent
from tillcast.queries.fragments_sql import (
    SPLIT_DATE_SQL,
    calendar_features,
    list_features,
    score,
    ewm_unadjusted,
    ewm_adjusted,
)

_SERIES_KEYS = "category, ship_state"


def _profile_ctes(source: str = "order_history") -> str:
    """Build CTEs for the daily series, series profiles and forecasts of the order lines in ``source``."""

    def seasonal_index_sql(period_col: str, periods_expr: str) -> str:
        return f"""
        SELECT {_SERIES_KEYS}, {period_col}, coalesce(typical / median(typical) OVER (PARTITION BY {_SERIES_KEYS}), 1) AS ratio
        FROM (SELECT {_SERIES_KEYS}, unnest({periods_expr})::INT AS {period_col} FROM levels)
        LEFT JOIN (SELECT {_SERIES_KEYS}, {period_col}, median(revenue) AS typical FROM days GROUP BY ALL)
            USING ({_SERIES_KEYS}, {period_col})"""

    return f"""
    WITH RECURSIVE members AS (
        SELECT {_SERIES_KEYS}, category AS own_category, ship_state AS own_state, order_date, amount, qty
        FROM {source} WHERE category IS NOT NULL AND ship_state IS NOT NULL
        UNION ALL SELECT 'all', 'all', {_SERIES_KEYS}, order_date, amount, qty FROM {source}
    ), days AS (
        SELECT {_SERIES_KEYS}, order_date, {calendar_features("order_date")}, sum(amount) AS revenue, avg(qty) AS qty,
            {most_frequent("own_category")} AS modal_category, {most_frequent("own_state")} AS modal_state,
            row_number() OVER (PARTITION BY {_SERIES_KEYS} ORDER BY order_date DESC) AS age
        FROM members GROUP BY {_SERIES_KEYS}, order_date
    ), levels AS (
        SELECT {_SERIES_KEYS}, max(order_date) AS last_date, count(*) AS observed_days,
            avg(revenue) FILTER (age <= 60) AS recent_mean, stddev_pop(revenue) FILTER (age <= 60) AS recent_std,
            median(revenue) AS median_total
        FROM days GROUP BY ALL
    ), trends AS (
        SELECT {_SERIES_KEYS}, count(*)::INT AS recent_days,
            if(count(*) < 14, 0, regr_slope(revenue, -age)) AS raw_slope,
            least(greatest(raw_slope, -0.02 * avg(revenue)), 0.02 * avg(revenue)) AS slope
        FROM days WHERE age <= 60 GROUP BY {_SERIES_KEYS}
    ), weekdays AS ({seasonal_index_sql("day_of_week", "range(7)")}
    ), months AS ({seasonal_index_sql("month", "range(1, 13)")}
    ), baselines AS (
        SELECT {_SERIES_KEYS}, day_of_week, count(revenue)::INT AS days_used,
            coalesce(median(revenue), any_value(recent_mean)) AS baseline
        FROM (SELECT *, unnest(range(7))::INT AS day_of_week FROM levels)
        LEFT JOIN (
            SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEYS}, day_of_week ORDER BY age) <= 8
        ) USING ({_SERIES_KEYS}, day_of_week) GROUP BY ALL
    ), drivers AS (
        SELECT {_SERIES_KEYS},
            first(modal_category ORDER BY round(earned, 4) DESC, modal_category)
                FILTER (modal_category IS NOT NULL) AS driver_category,
            {most_frequent("modal_state")} AS driver_state, avg(qty) FILTER (age <= 14) AS driver_qty
        FROM (SELECT *, sum(revenue) OVER (PARTITION BY {_SERIES_KEYS}, modal_category) AS earned FROM days)
        GROUP BY {_SERIES_KEYS}
    ), steps AS (
        SELECT {_SERIES_KEYS}, step, forecast_date, day_of_week, month, week, quarter, is_weekend, day_of_month,
            baseline * ratio AS base, slope, recent_mean, driver_category, driver_state, driver_qty
        FROM (
            SELECT *, last_date + step AS forecast_date, {calendar_features("last_date + step")}
            FROM (SELECT *, unnest(range(1, 31))::INT AS step FROM levels))
        JOIN trends USING ({_SERIES_KEYS}) JOIN drivers USING ({_SERIES_KEYS})
        JOIN baselines USING ({_SERIES_KEYS}, day_of_week) JOIN months USING ({_SERIES_KEYS}, month)
    ), walk AS (
        SELECT {_SERIES_KEYS}, 0 AS step, NULL::DOUBLE AS signal, list(revenue ORDER BY order_date) AS totals
        FROM days GROUP BY {_SERIES_KEYS}
        UNION ALL
        SELECT series_category, series_state, step, signal,
            list_append(totals, least(2.5 * recent_mean, greatest(0.2 * recent_mean,
                0.7 * base + 0.3 * least(1.5 * base, greatest(0.5 * base, signal)) + step * slope)))
        FROM (
            SELECT *, {score("inputs", "'champion'")} AS signal
            FROM (
                SELECT s.* REPLACE (driver_category AS category, driver_state AS ship_state),
                    s.category AS series_category, s.ship_state AS series_state, driver_qty AS qty,
                    'B2C' AS segment, totals, {list_features("totals", "recent_mean", "stddev_pop")},
                    {ewm_unadjusted("totals")} AS ewm_7
                FROM walk JOIN steps s
                    ON s.category = walk.category AND s.ship_state = walk.ship_state AND s.step = walk.step + 1
            ) inputs)
    ), forecasts AS (
        SELECT {_SERIES_KEYS}, step, forecast_date, base, signal, totals[-1] AS forecast
        FROM walk JOIN steps USING ({_SERIES_KEYS}, step)
    )"""


RECENT_LEVEL = f"{_profile_ctes()} SELECT * FROM levels"
CAPPED_TREND = f"{_profile_ctes()} SELECT * FROM trends"
WEEKDAY_INDEX = f"{_profile_ctes()} SELECT * FROM weekdays"
MONTH_INDEX = f"{_profile_ctes()} SELECT * FROM months"
SEASONAL_BASELINE = f"{_profile_ctes()} SELECT * FROM baselines"
FORECAST_DRIVERS = f"{_profile_ctes()} SELECT * FROM drivers"
BLENDED_FORECAST_BY_SERIES = f"{_profile_ctes()} SELECT * FROM forecasts"

HISTORY_WITH_FORECAST = f"""
    {_profile_ctes()}
    SELECT timeline.*, last_date AS cutover_date FROM (
        SELECT {_SERIES_KEYS}, order_date AS timeline_date, 'history' AS kind, revenue FROM days WHERE age <= 60
        UNION ALL SELECT {_SERIES_KEYS}, forecast_date, 'forecast', forecast FROM forecasts
    ) timeline JOIN levels USING ({_SERIES_KEYS})"""

FORECAST_BACKTEST = f"""
    {_profile_ctes(f"(SELECT * FROM order_history WHERE order_date < {SPLIT_DATE_SQL})")}, outcomes AS (
        SELECT {_SERIES_KEYS}, order_date AS forecast_date, sum(amount) AS actual FROM order_history GROUP BY ALL
        UNION ALL SELECT 'all', 'all', order_date, sum(amount) FROM order_history GROUP BY order_date
    )
    SELECT {_SERIES_KEYS}, count(*)::INT AS compared_days, sqrt(avg(pow(actual - forecast, 2))) AS rmse,
        avg(abs(actual - forecast)) AS mae, 100 * avg(abs((actual - forecast) / (actual + 1e-9))) AS mape_pct,
        avg(abs(actual - base)) AS base_mae
    FROM forecasts JOIN outcomes USING ({_SERIES_KEYS}, forecast_date) GROUP BY ALL"""

_SERIES_LINES = """
    SELECT ship_state AS series, * FROM order_history WHERE ship_state IS NOT NULL
    UNION ALL SELECT 'all', * FROM order_history"""

_LINE_FEATURES = f"""
    {calendar_features("last_date + 1")}, {list_features("amounts", "list_avg(amounts)", "stddev_samp")},
    {ewm_adjusted("amounts")} AS ewm_7"""

_SERIES_ENDS = f"""
    SELECT series, max(order_date) AS last_date, list(amount ORDER BY order_date, line_id) AS amounts,
        list(qty ORDER BY order_date, line_id) AS quantities,
        last(category ORDER BY order_date, line_id) AS last_category,
        last(ship_state ORDER BY order_date, line_id) AS last_ship_state
    FROM ({_SERIES_LINES}) GROUP BY series"""

NEXT_STEP_FEATURES = (
    f"SELECT series, last_date + 1 AS next_date, {_LINE_FEATURES} FROM ({_SERIES_ENDS})"
)

RECENT_ORDER_LINES = f"""
    SELECT series,
        row_number() OVER (PARTITION BY series ORDER BY order_date DESC, line_id DESC)::INT AS recency,
        line_id, order_date, amount
    FROM ({_SERIES_LINES}) QUALIFY recency <= 60"""


def _top_label_sql(label_col: str) -> str:
    return f"""(
        SELECT first(label ORDER BY round(revenue + if(label = walk.last_{label_col}, walk.added, 0), 4) DESC, label)
        FROM (SELECT series, {label_col} AS label, sum(amount) AS revenue FROM ({_SERIES_LINES}) GROUP BY ALL) totals
        WHERE totals.series = walk.series AND label IS NOT NULL)"""


RECURSIVE_FORECAST_BY_STATE = f"""
    WITH RECURSIVE walk AS (
        SELECT *, 0 AS step, 0::DOUBLE AS added, NULL::DOUBLE AS qty, NULL::VARCHAR AS category,
            NULL::VARCHAR AS ship_state
        FROM ({_SERIES_ENDS})
        UNION ALL
        SELECT series, last_date + 1, list_append(amounts, forecast), list_append(quantities, quantities[-1]),
            last_category, last_ship_state, step + 1, added + forecast, qty, category, ship_state
        FROM (
            SELECT *, {score("inputs", "'champion'")} AS forecast
            FROM (
                SELECT * REPLACE (coalesce(list_avg(quantities[-7:]), 0) AS qty,
                        {_top_label_sql("category")} AS category, {_top_label_sql("ship_state")} AS ship_state),
                    'B2C' AS segment, {_LINE_FEATURES}
                FROM walk WHERE step < 30
            ) inputs)
    )
    SELECT series, step, last_date AS forecast_date, qty, category, ship_state, amounts[-1] AS forecast
    FROM walk WHERE step > 0"""

ORDER_LINES_WITH_FORECAST = f"""
    SELECT series, 1 - recency AS position, order_date AS timeline_date, 'history' AS kind, amount,
        max(order_date) OVER (PARTITION BY series) AS cutover_date
    FROM ({RECENT_ORDER_LINES})
    UNION ALL
    SELECT series, step, forecast_date, 'forecast', forecast, forecast_date - step
    FROM ({RECURSIVE_FORECAST_BY_STATE})"""
