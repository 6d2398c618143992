"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS

SPLIT_DATE_SQL = "DATE '2022-06-01'"


def calendar_features(date_expr: str) -> str:
    """Build a select list of the six calendar features for a date."""
    return f"""
        month({date_expr})::INT AS month, (isodow({date_expr}) - 1)::INT AS day_of_week, week({date_expr})::INT AS week,
        quarter({date_expr})::INT AS quarter, (isodow({date_expr}) > 5)::INT AS is_weekend,
        day({date_expr})::INT AS day_of_month"""


def ewm_unadjusted(values: str) -> str:
    """Build SQL for the unadjusted exponentially weighted mean of a list, seeded with its first element."""
    return f"list_reduce({values}, lambda mean, x: 0.75 * mean + 0.25 * x)"


def ewm_adjusted(values: str) -> str:
    """Build SQL for the adjusted exponentially weighted mean of a list, with weight 0.75 ** i at lag i."""
    return f"list_reduce({values}, lambda total, x: 0.75 * total + x) / 4 / (1 - pow(0.75, len({values})))"


def window_features(
    value_col: str, skip: int = 0, deviation: str = "stddev_samp"
) -> str:
    """Build a select list of the seven sequence features over window ``w``, with frames ending ``skip`` rows back."""

    def frame_sql(window_size: int) -> str:
        return f"OVER (w ROWS BETWEEN {window_size - 1 + skip} PRECEDING AND {skip} PRECEDING)"

    def rolling_sql(agg_func: str, window_size: int) -> str:
        return f"CASE WHEN count(*) {frame_sql(window_size)} = {window_size} THEN {agg_func}({value_col}) {frame_sql(window_size)} END"

    return f"""
        lag({value_col}, 1) OVER w AS lag_1, lag({value_col}, 7) OVER w AS lag_7, lag({value_col}, 30) OVER w AS lag_30,
        {rolling_sql("avg", 7)} AS rolling_mean_7, {rolling_sql("avg", 30)} AS rolling_mean_30,
        {rolling_sql(deviation, 7)} AS rolling_std_7, {ewm_unadjusted(f"list({value_col}) {frame_sql(200)}")} AS ewm_7"""


def list_features(values: str, lag_default: str, deviation: str) -> str:
    """Build a select list of the lag and rolling features computed from the end of a list."""
    return f"""
        {values}[-1] AS lag_1, coalesce({values}[-7], {lag_default}) AS lag_7,
        coalesce({values}[-30], {lag_default}) AS lag_30,
        list_avg({values}[-7:]) AS rolling_mean_7, list_avg({values}[-30:]) AS rolling_mean_30,
        list_{deviation}({values}[-7:]) AS rolling_std_7"""


def line_features_sql(source: str, key_col: str, skip: int = 0) -> str:
    """Build a query that adds ``seq`` and all features to order lines and drops the 30 warm-up rows."""
    return f"""
    SELECT {key_col}, row_number() OVER w AS seq, order_date, status, category, qty, amount, ship_state, segment,
        {calendar_features("order_date")}, {window_features("amount", skip)}
    FROM {source} WINDOW w AS (ORDER BY order_date, {key_col}) QUALIFY row_number() OVER w > 30"""


def fences(source: str) -> str:
    """Build a query for the quartiles and 3 * IQR outlier fences of ``amount``."""
    return f"""
    SELECT q1, q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM {source})"""


def score(table_alias: str, model_name: str) -> str:
    """Build an expression that scores the features in ``table_alias`` with a saved linear model."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {table_alias}.{name}" for name in NUMERIC_INPUTS
    )
    one_hot_cases = " ".join(
        f"WHEN '{name}_' || {table_alias}.{name} THEN 1" for name in LABEL_COLUMNS
    )
    return f"""coalesce((
        SELECT sum(weight * CASE feature WHEN 'intercept' THEN 1 {numeric_cases} {one_hot_cases} END)
        FROM model_weights weights WHERE weights.model_name = {model_name}), 0)"""


def histogram(source: str, num_bins: int, group_keys: str) -> str:
    """Build a query for a histogram of column ``v``, with equal-width bins over each group's range."""
    return f"""
    WITH ranged AS (
        SELECT *, min(v) OVER g AS lo, max(v) OVER g AS hi FROM {source} WINDOW g AS (PARTITION BY {group_keys})
    ), counted AS (
        SELECT {group_keys}, if(lo = hi, lo - 0.5, lo) AS low, if(lo = hi, hi + 0.5, hi) AS high,
            if(lo = hi, {num_bins // 2}, least(floor({num_bins} * (v - lo) / (hi - lo)), {num_bins - 1})) AS home,
            count(*) AS n
        FROM ranged GROUP BY ALL
    )
    SELECT {group_keys}, bin::INT AS bin, low + bin * (high - low) / {num_bins} AS bin_start,
        low + (bin + 1) * (high - low) / {num_bins} AS bin_end, sum(if(home = bin, n, 0))::BIGINT AS row_count
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM counted) GROUP BY ALL"""


def metrics(predictions: str, group_keys: str) -> str:
    """Build a query for RMSE, MAE, R-squared and MAPE per group."""
    return f"""
    SELECT {group_keys}, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
        CASE WHEN count(*) = 1 THEN NULL
             WHEN min(actual) = max(actual) THEN (max(abs(miss)) = 0)::DOUBLE
             ELSE 1 - avg(miss * miss) / var_pop(actual) END AS r2,
        100 * avg(abs(miss / (actual + 1e-9))) AS mape_pct
    FROM (SELECT *, actual - prediction AS miss FROM {predictions}) WHERE miss IS NOT NULL GROUP BY {group_keys}"""
