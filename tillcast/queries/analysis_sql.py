"""DuckDB reference SQL for the descriptive queries."""

from tillcast.operators.correlation import CORRELATED_COLUMNS
from tillcast.queries.features_sql import HISTORY_FEATURES
from tillcast.queries.fragments_sql import histogram


def _top_labels_sql(column: str, limit: int) -> str:
    return f"""
    SELECT {column}, sum(amount) AS revenue,
        row_number() OVER (ORDER BY round(sum(amount), 4) DESC, {column})::INT AS revenue_rank
    FROM order_history WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY revenue_rank <= {limit}"""


def most_frequent(column: str) -> str:
    """Build a SQL aggregate for the mode of ``column``, ignoring nulls and breaking ties by smallest value."""
    return f"list_min(list_transform(map_entries(histogram({column})), lambda e: {{n: -e.value::BIGINT, k: e.key}})).k"


MONTHLY_REVENUE = """
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(amount) AS revenue FROM order_history GROUP BY ALL"""

DAILY_REVENUE_TREND = """
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS moving_average_7
    FROM (SELECT order_date, sum(amount) AS revenue FROM order_history GROUP BY ALL)
    WINDOW w AS (ORDER BY order_date ROWS 6 PRECEDING)"""

QUARTERLY_REVENUE = """
    SELECT year(order_date) || 'Q' || quarter(order_date) AS year_quarter, sum(amount) AS revenue
    FROM order_history GROUP BY ALL"""

WEEKDAY_AVERAGE = """
    SELECT (isodow(order_date) - 1)::INT AS day_of_week, strftime(order_date, '%a') AS day_name,
        (isodow(order_date) > 5)::INT AS is_weekend, avg(amount) AS mean_amount
    FROM order_history GROUP BY ALL"""

SEGMENT_SHARE = """
    SELECT segment, sum(amount) AS revenue,
        100 * sum(amount) / (SELECT sum(amount) FROM order_history) AS share_pct
    FROM order_history GROUP BY segment"""

TOP_CATEGORIES = _top_labels_sql("category", 10)
TOP_STATES = _top_labels_sql("ship_state", 10)

CATEGORY_MONTH_MATRIX = f"""
    WITH cells AS (
        SELECT category, strftime(order_date, '%Y-%m') AS year_month, sum(amount) AS revenue
        FROM order_history SEMI JOIN ({_top_labels_sql("category", 8)}) USING (category) GROUP BY ALL
    ), grid AS (
        SELECT DISTINCT category, unnest((SELECT list(DISTINCT year_month) FROM cells)) AS year_month FROM cells
    )
    SELECT category, year_month, coalesce(revenue, 0) AS revenue
    FROM grid LEFT JOIN cells USING (category, year_month)"""

TOP_CATEGORY_LINES = f"""
    SELECT line_id, category, qty, amount FROM order_history SEMI JOIN ({_top_labels_sql("category", 6)}) USING (category)"""

DAILY_PROFILE = f"""
    SELECT order_date, sum(amount) AS amount, avg(qty) AS qty, {most_frequent("category")} AS category,
        {most_frequent("ship_state")} AS ship_state, (isodow(order_date) - 1)::INT AS day_of_week,
        month(order_date)::INT AS month
    FROM order_history GROUP BY order_date"""

CAPPED_AMOUNTS = """
    SELECT line_id, amount, least(amount, (SELECT quantile_cont(amount, 0.99) FROM order_history)) AS capped_amount
    FROM order_history"""

AMOUNT_HISTOGRAM = f"""
    SELECT bin, bin_start, bin_end, row_count AS orders
    FROM ({histogram(f"(SELECT 0 AS whole, capped_amount AS v FROM ({CAPPED_AMOUNTS}))", 60, "whole")})"""

AMOUNT_DENSITY = f"""
    WITH capped AS (SELECT capped_amount AS v FROM ({CAPPED_AMOUNTS})), points AS (
        SELECT unnest(range(300))::INT AS point_no, min(v) AS lo, max(v) AS hi,
            stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM capped HAVING min(v) < max(v)
    )
    SELECT point_no, x, (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM capped) / h / sqrt(2 * pi()) AS density
    FROM (SELECT *, lo + point_no * (hi - lo) / 299 AS x FROM points)"""

_CELLS = (
    "["
    + ", ".join(f"{{name: '{name}', v: {name}::DOUBLE}}" for name in CORRELATED_COLUMNS)
    + "]"
)

CORRELATION_MATRIX = f"""
    WITH pairs AS (
        SELECT a, unnest(cells) AS b
        FROM (
            SELECT {_CELLS} AS cells, unnest(cells) AS a
            FROM (({HISTORY_FEATURES}) UNION ALL BY NAME SELECT NULL AS amount))
    )
    SELECT a.name AS feature_a, b.name AS feature_b, nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
    FROM pairs GROUP BY ALL"""

ANALYSIS_REPORT = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, sum({column})::DOUBLE AS total FROM ({query})"
    for report, query, column in (
        ("monthly_revenue", MONTHLY_REVENUE, "revenue"),
        ("daily_revenue_trend", DAILY_REVENUE_TREND, "moving_average_7"),
        ("quarterly_revenue", QUARTERLY_REVENUE, "revenue"),
        ("weekday_average", WEEKDAY_AVERAGE, "mean_amount"),
        ("segment_share", SEGMENT_SHARE, "revenue"),
        ("top_categories", TOP_CATEGORIES, "revenue"),
        ("top_states", TOP_STATES, "revenue"),
        ("category_month_matrix", CATEGORY_MONTH_MATRIX, "revenue"),
        ("top_category_lines", TOP_CATEGORY_LINES, "amount"),
        ("amount_histogram", AMOUNT_HISTOGRAM, "orders"),
        ("amount_density", AMOUNT_DENSITY, "density"),
        ("correlation_matrix", CORRELATION_MATRIX, "correlation"),
    )
)
