"""DuckDB reference SQL for the dashboard queries that do not require model training."""

from tillcast.queries.forecasts_sql import NEXT_STEP_FEATURES
from tillcast.queries.fragments_sql import score

FILTER_OPTIONS = """
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY label)::INT AS sort_no
    FROM (
        SELECT 'category' AS dimension, category AS label FROM order_history
        UNION SELECT 'ship_state', ship_state FROM order_history
        UNION SELECT 'segment', segment FROM order_history
        UNION SELECT 'first_date', min(order_date)::VARCHAR FROM order_history
        UNION SELECT 'last_date', max(order_date)::VARCHAR FROM order_history
    ) WHERE label IS NOT NULL"""

SLICE_SALES = """
    SELECT * EXCLUDE (loaded_at) FROM order_history
    WHERE category IN ('T-Shirt', 'Sandals', 'Home Décor') AND segment = 'B2C'
        AND order_date BETWEEN DATE '2021-10-16' AND DATE '2022-06-01'"""

_WITH_SELECTED = """
    WITH selected AS MATERIALIZED (
        SELECT view_id, order_history.*, strftime(order_date, '%Y-%m') AS year_month
        FROM saved_views JOIN order_history
            ON (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
            AND (coalesce(len(ship_states), 0) = 0 OR list_contains(ship_states, ship_state))
            AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))
            AND (start_date IS NULL OR end_date IS NULL OR order_date BETWEEN start_date AND end_date)
    )"""


def _top_labels_sql(column: str, limit: int) -> str:
    return f"""
    SELECT view_id, {column}, sum(amount) AS earned FROM selected WHERE {column} IS NOT NULL
    GROUP BY view_id, {column}
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY round(sum(amount), 4) DESC, {column}) <= {limit}"""


VIEW_KPIS = f"""
    {_WITH_SELECTED}
    SELECT totals.*, category AS top_category, ship_state AS top_state
    FROM (
        SELECT view_id, coalesce(sum(amount), 0) AS revenue, count(amount) AS orders,
            coalesce(avg(amount), 0) AS avg_order_value
        FROM saved_views LEFT JOIN selected USING (view_id) GROUP BY ALL
    ) totals
    LEFT JOIN ({_top_labels_sql("category", 1)}) USING (view_id) LEFT JOIN ({_top_labels_sql("ship_state", 1)}) USING (view_id)"""

VIEW_DAILY_TREND = f"""
    {_WITH_SELECTED}
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS moving_average_7
    FROM (SELECT view_id, order_date, sum(amount) AS revenue FROM selected GROUP BY ALL)
    WINDOW w AS (PARTITION BY view_id ORDER BY order_date ROWS 6 PRECEDING)"""

VIEW_SEGMENT_SHARE = f"""
    {_WITH_SELECTED}
    SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY view_id) AS share_pct
    FROM (SELECT view_id, segment, sum(amount) AS revenue FROM selected GROUP BY ALL)"""

VIEW_CATEGORY_MONTH_MATRIX = f"""
    {_WITH_SELECTED}, cells AS (
        SELECT view_id, category, year_month, sum(amount) AS revenue
        FROM selected SEMI JOIN ({_top_labels_sql("category", 8)}) USING (view_id, category) GROUP BY ALL
    )
    SELECT view_id, category, year_month, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT view_id, category FROM cells)
    JOIN (SELECT DISTINCT view_id, year_month FROM cells) USING (view_id)
    LEFT JOIN cells USING (view_id, category, year_month)"""

DASHBOARD_REFRESH = f"""
    {_WITH_SELECTED}
    SELECT view_id, 'total' AS panel, 'all' AS label, sum(amount) AS revenue FROM selected GROUP BY ALL
    UNION ALL SELECT view_id, 'month', year_month, sum(amount) FROM selected GROUP BY ALL
    UNION ALL SELECT view_id, 'quarter', year(order_date) || 'Q' || quarter(order_date), sum(amount)
        FROM selected GROUP BY ALL
    UNION ALL SELECT view_id, 'segment', segment, sum(amount) FROM selected GROUP BY ALL
    UNION ALL SELECT view_id, 'top_category', category, earned FROM ({_top_labels_sql("category", 10)})
    UNION ALL SELECT view_id, 'top_state', ship_state, earned FROM ({_top_labels_sql("ship_state", 10)})"""

VIEW_NEXT_DAY_PREDICTION = f"""
    {_WITH_SELECTED}, inputs AS (
        SELECT *, top_category AS category, top_state AS ship_state, 'B2C' AS segment
        FROM (
            SELECT view_id, 'all' AS series, list_avg(list(qty ORDER BY order_date, line_id)[-7:]) AS qty
            FROM selected GROUP BY view_id)
        JOIN ({VIEW_KPIS}) USING (view_id) JOIN ({NEXT_STEP_FEATURES}) USING (series)
    )
    SELECT view_id, next_date, qty, top_category, top_state, {score("inputs", "'champion'")} AS prediction
    FROM inputs"""

SCORE_WHATIF_REQUESTS = f"""
    WITH inputs AS (
        SELECT * FROM (SELECT DISTINCT * REPLACE (coalesce(qty, 5) AS qty), 'all' AS series FROM whatif_requests)
        LEFT JOIN ({NEXT_STEP_FEATURES}) USING (series)
    )
    SELECT request_id, qty,
        CASE WHEN qty >= 1 AND model_name IN (SELECT model_name FROM model_weights)
             THEN {score("inputs", "inputs.model_name")} END AS prediction
    FROM inputs"""
