"""DuckDB reference SQL for the ingestion and preparation queries."""

from tillcast.functions.parsing import MISSING_MARKERS
from tillcast.queries.fragments_sql import line_features_sql, fences

_NUMBER = r"'[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*'"
_REQUIRED = "['Date', 'Status', 'Category', 'Qty', 'Amount', 'ship-state', 'B2B']"


def _number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN try_cast({text} AS DOUBLE) END"


def _strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _field(column_name: str) -> str:
    field_expr = f"fields[list_position(names, '{column_name}')]"
    return f"CASE WHEN {field_expr} NOT IN {MISSING_MARKERS} THEN {field_expr} END"


_CATEGORY = rf"""coalesce(array_to_string(list_transform(
    regexp_extract_all({_strip("category")}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|(?s:.)'),
    lambda run: upper(run[1]) || lower(run[2:])), ''), 'Nan')"""
_STATE = f"coalesce(upper({_strip('ship_state')}), 'NAN')"
_SEGMENT = (
    f"if(lower({_strip('segment')}) IN ('true', '1', 'yes', 'y', 'b2b'), 'B2B', 'B2C')"
)


def validated_rows_sql(source: str) -> str:
    """Build a query that adds ``parsed_date``, ``parsed_amount`` and ``failure`` (the first failed rule) to raw rows."""
    return f"""
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '[0-9][0-9]?-[0-9][0-9]?-[0-9][0-9]')
             THEN try_strptime(order_date, '%m-%d-%y')::DATE END AS parsed_date,
        {_number("amount")} AS parsed_amount,
        CASE WHEN (status ILIKE '%shipped%' OR status ILIKE '%delivered%') IS NOT TRUE THEN 'status'
             WHEN parsed_date IS NULL THEN 'date'
             WHEN (parsed_amount > 0 AND isfinite(parsed_amount)) IS NOT TRUE THEN 'amount' END AS failure
    FROM {source}"""


_FILES = rf"""
    SELECT file_id,
        list_transform(
            regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))) AS lines,
        coalesce(lines[1], []) AS names,
        list_filter({_REQUIRED}, lambda name: NOT list_contains(names, name)) AS missing
    FROM export_files"""

CHECK_EXPORT_HEADERS = f"""
    SELECT file_id, len(names)::INT AS header_columns, array_to_string(missing, ',') AS missing_columns,
        missing = [] AS accepted
    FROM ({_FILES})"""

INGEST_EXPORT_FILES = f"""
    SELECT file_id, record_no, {_field("Date")} AS order_date, {_field("Status")} AS status,
        {_field("Category")} AS category,
        CASE WHEN {_number(_field("Qty"))} % 1 = 0 THEN try_cast({_number(_field("Qty"))} AS INT) END AS qty,
        {_field("Amount")} AS amount, {_field("ship-state")} AS ship_state, {_field("B2B")} AS segment
    FROM (
        SELECT file_id, names, unnest(lines) AS fields, unnest(range(len(lines))) AS record_no
        FROM ({_FILES}) WHERE missing = []
    ) WHERE record_no > 0"""

CLEAN_ORDER_LINES = f"""
    SELECT row_id, parsed_date AS order_date, status, {_CATEGORY} AS category, qty, parsed_amount AS amount,
        {_STATE} AS ship_state, {_SEGMENT} AS segment
    FROM ({validated_rows_sql("order_export")}) WHERE failure IS NULL"""

LABEL_SPELLINGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name} AS raw_value, {label_expr} AS label, count(*) AS row_count
    FROM order_export GROUP BY {name}"""
    for name, label_expr in (
        ("category", _CATEGORY),
        ("ship_state", _STATE),
        ("segment", _SEGMENT),
    )
)

_WITH_FENCES = f"WITH clean AS ({CLEAN_ORDER_LINES}), fences AS ({fences('clean')})"
_WITHIN_FENCES = (
    "BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)"
)

OUTLIER_FENCES = f"""
    {_WITH_FENCES}, outside AS (SELECT amount FROM clean WHERE amount NOT {_WITHIN_FENCES})
    SELECT (SELECT count(*) FROM clean) AS orders, *, (SELECT count(*) FROM outside) AS outliers,
        (SELECT coalesce(sum(amount), 0) FROM outside) AS outlier_revenue
    FROM fences"""

PREPARE_SALES = f"""
    {_WITH_FENCES}, inside AS (SELECT * FROM clean WHERE amount {_WITHIN_FENCES}) {line_features_sql("inside", "row_id")}"""

REJECTED_ORDER_LINES = f"""
    {_WITH_FENCES}
    SELECT row_id, coalesce(failure, if(parsed_amount {_WITHIN_FENCES}, 'warmup', 'outlier')) AS reason,
        order_date, status, amount
    FROM ({validated_rows_sql("order_export")}) WHERE row_id NOT IN (SELECT row_id FROM ({PREPARE_SALES}))"""

CLEANING_FUNNEL = f"""
    WITH stages(stage_no, stage) AS (
        VALUES (0, 'loaded'), (1, 'status'), (2, 'date'), (3, 'amount'), (4, 'outlier'), (5, 'warmup')
    )
    SELECT stage_no, stage,
        (SELECT count(*) FROM order_export) - sum(count(row_id)) OVER (ORDER BY stage_no)::BIGINT AS rows_kept,
        count(row_id) AS rows_removed
    FROM stages LEFT JOIN ({REJECTED_ORDER_LINES}) ON reason = stage GROUP BY stage_no, stage"""

PREPARED_PROFILE = f"""
    SELECT count(*) AS row_count, 20 AS column_count, min(order_date) AS first_date,
        max(order_date) AS last_date, count(DISTINCT category) AS categories,
        count(DISTINCT ship_state) AS states, avg(amount) AS mean_amount, count(*) - count(qty) AS null_cells
    FROM ({PREPARE_SALES})"""

RELOAD_PREPARED_SALES = f"""
    SELECT * REPLACE (
        CASE WHEN category NOT IN {MISSING_MARKERS} THEN category END AS category,
        CASE WHEN ship_state NOT IN {MISSING_MARKERS} THEN ship_state END AS ship_state)
    FROM ({PREPARE_SALES})"""

EXPORT_TO_MONTHLY_REVENUE = f"""
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(amount) AS revenue, count(*) AS orders
    FROM ({PREPARE_SALES}) GROUP BY ALL"""
