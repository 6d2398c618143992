"""Model stores shared by the queries in a Spark application.

Training queries always fit their models and save them here. Other queries reuse a stored model if it
was trained on the same data with the same settings, and train a new one otherwise.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.dataset import Dataset
from tillcast.models.store import FittedModel, ModelStore
from tillcast.models.training import load_or_train
from tillcast.sources.scratch import get_app_scratch_dir


@lru_cache(maxsize=2)
def _get_cached_store(spark: SparkSession, path: str) -> ModelStore:
    """Return a cached store so its models stay in memory, as a large random forest is slow to reload."""
    return ModelStore(spark, path)


def line_model_store(spark: SparkSession) -> ModelStore:
    """Return the store for models that predict order line amounts."""
    return _get_cached_store(spark, f"{get_app_scratch_dir(spark)}/line-models")


def daily_model_store(spark: SparkSession) -> ModelStore:
    """Return the store for models that predict daily revenue per category."""
    return _get_cached_store(spark, f"{get_app_scratch_dir(spark)}/daily-models")


def load_or_train_line_models(
    lines_df: DataFrame, model_names: Sequence[str]
) -> dict[str, FittedModel]:
    """Load the named order line amount models from the store, training them if needed."""
    return load_or_train(
        Dataset.of_lines(lines_df), line_model_store(lines_df.sparkSession), model_names
    )
