"""DuckDB reference SQL for the final results of the streaming and upsert queries, computed over full tables.

Jobs that produce the same result as a batch query reuse that query's SQL.
"""

from tillcast.columns import SEQUENCE_FEATURES
from tillcast.queries.features_sql import HISTORY_FEATURES
from tillcast.queries.fragments_sql import line_features_sql, fences, metrics
from tillcast.queries.preparation_sql import (
    CHECK_EXPORT_HEADERS,
    CLEAN_ORDER_LINES,
    INGEST_EXPORT_FILES,
    validated_rows_sql,
)

LOAD_LOG = f"""
    SELECT file_id, accepted, count(record_no) AS records,
        count(record_no) FILTER (failure IS NULL) AS clean_records,
        coalesce(sum(parsed_amount) FILTER (failure IS NULL), 0) AS revenue
    FROM ({CHECK_EXPORT_HEADERS}) LEFT JOIN ({validated_rows_sql(f"({INGEST_EXPORT_FILES})")}) USING (file_id) GROUP BY ALL"""

DAILY_SEGMENT_REVENUE = f"""
    SELECT order_date, segment, sum(amount) AS revenue, count(*) AS orders, avg(amount) AS avg_order_value
    FROM ({CLEAN_ORDER_LINES}) GROUP BY ALL"""

ARRIVAL_FUNNEL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS loaded,
        count(*) FILTER (failure = 'status') AS bad_status, count(*) FILTER (failure = 'date') AS bad_date,
        count(*) FILTER (failure = 'amount') AS bad_amount, count(*) FILTER (failure IS NULL) AS kept
    FROM ({validated_rows_sql("order_export")}) GROUP BY ALL"""

OUTLIER_LINES = f"""
    SELECT row_id, order_date, category, amount, lower_fence, upper_fence
    FROM ({CLEAN_ORDER_LINES}) JOIN ({fences("order_history")}) ON amount < lower_fence OR amount > upper_fence"""

DAILY_MODEL_METRICS = metrics(
    "(SELECT *, logged_at::DATE AS log_date FROM prediction_log)",
    "model_name, log_date",
)

MERGED_DAILY_TOTALS = """
    SELECT order_date, category, ship_state, segment, sum(amount) AS revenue, count(*) AS orders,
        count(DISTINCT (loaded_at >= '2021-10-17', loaded_at >= '2022-06-01', loaded_at >= '2022-09-01'))::INT AS loads
    FROM order_history GROUP BY ALL"""

CHANGED_FEATURE_ROWS = f"""
    WITH earlier AS (SELECT * FROM order_history WHERE loaded_at < '2022-09-01')
    SELECT line_id, if(old_seq IS NULL, 'inserted', 'updated') AS change_kind, seq, order_date,
        {", ".join(SEQUENCE_FEATURES)}
    FROM ({HISTORY_FEATURES})
    LEFT JOIN (SELECT line_id, seq AS old_seq FROM ({line_features_sql("earlier", "line_id")})) USING (line_id)
    WHERE seq IS DISTINCT FROM old_seq"""
