"""Queries that run a streaming or upsert job over an entire table and return its persisted output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.upserts import (
    DailyTotalsTable,
    FeatureTable,
    split_loads_by_arrival,
)
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import (
    EXPORT_FILES,
    MODEL_WEIGHTS,
    ORDER_EXPORT,
    ORDER_HISTORY,
    PREDICTION_LOG,
    SAVED_VIEWS,
    WHATIF_REQUESTS,
    Table,
)
from tillcast.streaming import history, ingest, orders, predictions, preparation
from tillcast.streaming.sinks import StreamOutput

# Start times of the second, third and fourth incremental loads of the order history.
LOAD_STARTS = (datetime(2021, 10, 17), datetime(2022, 6, 1), datetime(2022, 9, 1))


def _stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return table.stream(spark, table.path(data_dir))


def _create_stream_output(spark: SparkSession) -> StreamOutput:
    return StreamOutput(new_scratch_path(spark, "stream"))


def stream_ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and clean all export files as a stream, and return the load log."""
    return (
        ingest.ingest_texts(
            _stream(spark, data_dir, EXPORT_FILES), _create_stream_output(spark)
        )
        .wait()
        .drop("file_name")
    )


def stream_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export stream and return the typed order lines."""
    return orders.clean_lines(
        _stream(spark, data_dir, ORDER_EXPORT), _create_stream_output(spark)
    ).wait()


def stream_prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the prepared table as outlier fences change and late-arriving lines shift sequence numbers."""
    return preparation.prepare_sales(
        _stream(spark, data_dir, ORDER_EXPORT), _create_stream_output(spark)
    ).wait()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per segment from the raw stream, updating past days for late-arriving lines."""
    return orders.daily_revenue(
        _stream(spark, data_dir, ORDER_EXPORT), _create_stream_output(spark)
    ).wait()


def stream_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule per arrival date."""
    return orders.feed_quality(
        _stream(spark, data_dir, ORDER_EXPORT.with_arrival()),
        _create_stream_output(spark),
    ).wait()


def stream_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming order lines whose amounts are outside the outlier fences of the stored history."""
    export_stream = _stream(spark, data_dir, ORDER_EXPORT)
    history_df = ORDER_HISTORY.load(spark, data_dir)
    return orders.flag_outliers(
        export_stream, history_df, _create_stream_output(spark)
    ).wait()


def stream_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each saved view's KPIs and top-ranked labels as order lines arrive."""
    lines_stream = _stream(spark, data_dir, ORDER_HISTORY)
    saved_views_df = SAVED_VIEWS.load(spark, data_dir)
    return history.view_kpis(
        lines_stream, saved_views_df, _create_stream_output(spark)
    ).wait()


def stream_next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the default model inputs, overall and per state, as lines arrive out of order."""
    return history.default_inputs(
        _stream(spark, data_dir, ORDER_HISTORY), _create_stream_output(spark)
    ).wait()


def stream_score_whatif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per what-if request, deduplicating retries regardless of how late they arrive."""
    weights_df = MODEL_WEIGHTS.load(spark, data_dir)
    history_df = ORDER_HISTORY.load(spark, data_dir)
    return predictions.answer_requests(
        _stream(spark, data_dir, WHATIF_REQUESTS),
        weights_df,
        history_df,
        _create_stream_output(spark),
    ).wait()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily evaluation metrics per model from the prediction log stream."""
    return predictions.model_metrics(
        _stream(spark, data_dir, PREDICTION_LOG.with_arrival()),
        _create_stream_output(spark),
    ).wait()


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the four order history loads in sequence and return the stored daily totals."""
    table = DailyTotalsTable(spark, new_scratch_path(spark, "daily-totals"))
    for load_id, load_df in split_loads_by_arrival(
        ORDER_HISTORY.with_arrival().load(spark, data_dir), LOAD_STARTS
    ).items():
        table.merge(load_df, load_id)
    return table.read()


def upsert_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table rows inserted or resequenced by the last order history load."""
    initial_df, incremental_df = split_loads_by_arrival(
        ORDER_HISTORY.with_arrival().load(spark, data_dir), LOAD_STARTS[-1:]
    ).values()
    table = FeatureTable(spark, new_scratch_path(spark, "features"))
    table.merge(initial_df)
    return table.merge(incremental_df)
