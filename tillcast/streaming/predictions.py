"""Streaming jobs that score what-if requests and evaluate logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.forecasting.lines import get_default_inputs
from tillcast.models import evaluation, scenarios
from tillcast.models.formulas import build_linear_models
from tillcast.streaming.sinks import (
    LARGE_STATE_CONF,
    BatchAppendTable,
    RunningJob,
    StreamOutput,
    clone_stream_in_new_session,
)

_PREDICTIONS_DDL = "request_id bigint, qty double, prediction double"


def answer_requests(
    requests: DataFrame, weights: DataFrame, history: DataFrame, output: StreamOutput
) -> RunningJob:
    """Append one prediction per request, scored with the saved model it specifies.

    Retries can arrive arbitrarily late, so deduplication state is retained indefinitely.
    """
    models = build_linear_models(weights)
    defaults = get_default_inputs(history)
    prediction_table = BatchAppendTable(
        requests.sparkSession, output.path("answers"), _PREDICTIONS_DDL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_table.write(
            scenarios.score_requests(batch_df, models, defaults), batch_id
        )

    deduplicated_requests = clone_stream_in_new_session(
        requests, LARGE_STATE_CONF
    ).dropDuplicates(["request_id"])
    return output.for_each_batch(
        deduplicated_requests, process_batch, prediction_table.read
    )


def model_metrics(predictions: DataFrame, output: StreamOutput) -> RunningJob:
    """Upsert regression metrics per model and log date."""
    keys = ["model_name", "log_date"]
    metrics = evaluation.regression_metrics(
        predictions.withColumn("log_date", F.to_date("logged_at")), keys
    )
    return output.upsert(metrics, "model_metrics", keys, "log_date")
