"""DuckDB reference SQL for the model evaluation queries that require no training."""

from tillcast.queries.features_sql import MODEL_ROWS
from tillcast.queries.fragments_sql import SPLIT_DATE_SQL, histogram, metrics, score

SAVED_MODEL_PREDICTIONS = f"""
    WITH test AS (
        SELECT *, row_number() OVER (ORDER BY seq) - 1 AS test_index FROM ({MODEL_ROWS}) WHERE order_date >= {SPLIT_DATE_SQL}
    ), inputs AS (
        SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name FROM test
    )
    SELECT model_name, line_id, test_index, amount AS actual, {score("inputs", "inputs.model_name")} AS prediction
    FROM inputs"""

REGRESSION_METRICS = metrics("prediction_log", "run_id, model_name")


def _leaderboard(metrics_sql: str, group_keys: str, partition_clause: str) -> str:
    return f"""
    SELECT *, rmse = min(rmse) OVER run AS best_rmse, mae = min(mae) OVER run AS best_mae,
        coalesce(r2 = max(r2) OVER run, false) AS best_r2, mape_pct = min(mape_pct) OVER run AS best_mape
    FROM (
        SELECT {group_keys}, round_even(rmse, 2) AS rmse, round_even(mae, 2) AS mae,
            round_even(r2, 4) AS r2, round_even(mape_pct, 2) AS mape_pct
        FROM ({metrics_sql}))
    WINDOW run AS ({partition_clause})"""


BEST_MODEL_PER_METRIC = _leaderboard(
    REGRESSION_METRICS, "run_id, model_name", "PARTITION BY run_id"
)
SAVED_MODEL_LEADERBOARD = _leaderboard(
    metrics(f"({SAVED_MODEL_PREDICTIONS})", "model_name"), "model_name", ""
)

RESIDUAL_HISTOGRAM = histogram(
    "(SELECT *, actual - prediction AS v FROM prediction_log WHERE v IS NOT NULL)",
    40,
    "run_id, model_name",
)
