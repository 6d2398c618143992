"""Queries that derive model features from the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    LABEL_COLUMNS,
    NUMERIC_INPUTS,
    PREPARED_COLUMNS,
    SEQUENCE_FEATURES,
)
from tillcast.models import dataset
from tillcast.models.scenarios import with_default_qty
from tillcast.operators import features
from tillcast.operators.ordering import add_row_numbers
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import ORDER_HISTORY, WHATIF_REQUESTS

_SLOTS = [f"{column}_slot" for column in LABEL_COLUMNS]


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, lag, rolling and smoothed features over one global sequence, excluding warm-up rows."""
    return features.build_line_features(ORDER_HISTORY.load(spark, data_dir)).select(
        "line_id", "seq", *PREPARED_COLUMNS
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence features from preceding lines only, to avoid target leakage."""
    features_df = features.build_line_features(
        ORDER_HISTORY.load(spark, data_dir), include_current=False
    )
    return features_df.select("line_id", "seq", "amount", *SEQUENCE_FEATURES)


def smoothed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted and unadjusted exponentially weighted means of the amount, including warm-up rows."""
    smoothed_df = features.add_ewm_columns(
        add_row_numbers(ORDER_HISTORY.load(spark, data_dir), "line_id")
    )
    return smoothed_df.select("line_id", "seq", "ewm_unadjusted", "ewm_adjusted")


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence features per category. Warm-up rows are kept, so early rows have null features."""
    numbered_df = add_row_numbers(
        ORDER_HISTORY.load(spark, data_dir).filter(F.isnotnull("category")),
        "line_id",
        ["category"],
    )
    features_df = features.add_sequence_features(numbered_df, ["category"])
    return features_df.select("line_id", "category", "seq", *SEQUENCE_FEATURES)


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with features computed from preceding days."""
    return dataset.build_daily_category_rows(ORDER_HISTORY.load(spark, data_dir))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature layout, then count each feature's nonzero values in the train and test sets."""
    lines = ORDER_HISTORY.load(spark, data_dir)
    layout = dataset.build_line_layout(lines)
    layout.save(spark, new_scratch_path(spark, "layout"))
    return dataset.count_nonzero_features(dataset.build_model_rows(lines), layout)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact design matrix: the target, numeric features and one-hot index of each categorical value."""
    lines = ORDER_HISTORY.load(spark, data_dir)
    encoded_df = dataset.build_line_layout(lines).describe(
        dataset.build_model_rows(lines)
    )
    return encoded_df.select("line_id", "amount", *NUMERIC_INPUTS, *_SLOTS, "width")


def align_whatif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode what-if requests in the training layout, using 0 for unseen categorical values and missing features."""
    layout = dataset.build_line_layout(ORDER_HISTORY.load(spark, data_dir))
    encoded_df = layout.describe(
        with_default_qty(WHATIF_REQUESTS.load(spark, data_dir).distinct())
    )
    return encoded_df.select(
        "request_id",
        F.col("qty").alias("qty_input"),
        *_SLOTS,
        "nonzero_inputs",
        "width",
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's train/test assignment and its index within that split."""
    return dataset.time_split(ORDER_HISTORY.load(spark, data_dir))
