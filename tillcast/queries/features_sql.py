"""DuckDB reference SQL for the feature queries."""

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS, SEQUENCE_FEATURES
from tillcast.queries.fragments_sql import (
    SPLIT_DATE_SQL,
    calendar_features,
    line_features_sql,
    ewm_unadjusted,
    ewm_adjusted,
    window_features,
)

HISTORY_FEATURES = line_features_sql("order_history", "line_id")
MODEL_ROWS = f"SELECT * FROM ({HISTORY_FEATURES}) WHERE qty IS NOT NULL"

LEAK_FREE_FEATURES = f"""
    SELECT line_id, seq, amount, {", ".join(SEQUENCE_FEATURES)}
    FROM ({line_features_sql("order_history", "line_id", skip=1)})"""

SMOOTHED_AMOUNTS = f"""
    SELECT line_id, seq, {ewm_unadjusted("amounts")} AS ewm_unadjusted, {ewm_adjusted("amounts")} AS ewm_adjusted
    FROM (
        SELECT line_id, row_number() OVER w AS seq, list(amount) OVER (w ROWS 200 PRECEDING) AS amounts
        FROM order_history WINDOW w AS (ORDER BY order_date, line_id))"""

CATEGORY_FEATURES = f"""
    SELECT line_id, category, row_number() OVER w AS seq, {window_features("amount")}
    FROM order_history WHERE category IS NOT NULL
    WINDOW w AS (PARTITION BY category ORDER BY order_date, line_id)"""

DAILY_FEATURES = f"""
    SELECT *, {calendar_features("order_date")}, {window_features("revenue", skip=1, deviation="stddev_pop")}
    FROM (SELECT category, order_date, sum(amount) AS revenue FROM order_history GROUP BY ALL)
    WHERE category IS NOT NULL
    WINDOW w AS (PARTITION BY category ORDER BY order_date) QUALIFY row_number() OVER w > 30"""

_INPUT_VALUES = " UNION ALL ".join(
    [
        *(
            f"SELECT {block} AS block, '{name}' AS feature, {name} <> 0 AS used, order_date FROM model_rows"
            f" UNION ALL SELECT {block}, '{name}', false, NULL"
            for block, name in enumerate(NUMERIC_INPUTS)
        ),
        *(
            f"SELECT {block}, '{name}_' || {name}, true, order_date FROM model_rows WHERE {name} IS NOT NULL"
            for block, name in enumerate(LABEL_COLUMNS, len(NUMERIC_INPUTS))
        ),
    ]
)

FEATURE_LAYOUT = f"""
    WITH model_rows AS MATERIALIZED ({MODEL_ROWS})
    SELECT (row_number() OVER (ORDER BY block, feature) - 1)::INT AS slot, feature,
        count(*) FILTER (used AND order_date < {SPLIT_DATE_SQL}) AS train_nonzero,
        count(*) FILTER (used AND order_date >= {SPLIT_DATE_SQL}) AS test_nonzero
    FROM ({_INPUT_VALUES}) GROUP BY block, feature"""

_SLOTS = ", ".join(
    f"(SELECT slot FROM layout WHERE feature = '{name}_' || {name}) AS {name}_slot"
    for name in LABEL_COLUMNS
)
_WIDTH = "(SELECT count(*) FROM layout)::INT AS width"

ENCODE_FEATURES = f"""
    WITH layout AS MATERIALIZED ({FEATURE_LAYOUT})
    SELECT line_id, amount, {", ".join(NUMERIC_INPUTS)}, {_SLOTS}, {_WIDTH} FROM ({MODEL_ROWS})"""

ALIGN_WHATIF_REQUESTS = f"""
    WITH layout AS MATERIALIZED ({FEATURE_LAYOUT})
    SELECT *,
        list_count([nullif(qty_input, 0), category_slot, ship_state_slot, segment_slot])::INT AS nonzero_inputs,
        {_WIDTH}
    FROM (SELECT DISTINCT request_id, coalesce(qty, 5) AS qty_input, {_SLOTS} FROM whatif_requests)"""

TIME_SPLIT = f"""
    SELECT line_id, order_date, if(order_date < {SPLIT_DATE_SQL}, 'train', 'test') AS side,
        row_number() OVER (PARTITION BY order_date < {SPLIT_DATE_SQL} ORDER BY seq) - 1 AS side_index
    FROM ({MODEL_ROWS})"""
