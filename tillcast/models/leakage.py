"""Measure target leakage: how much model accuracy comes from features that include the predicted amount."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS
from tillcast.models.dataset import SPLIT_DATE, Dataset, is_training
from tillcast.models.training import fit_least_squares
from tillcast.session import run_concurrently

# Whether each variant's rolling and smoothed features include the line's own amount.
VARIANTS = {"with_current": True, "leak_free": False}


def compare_leakage(lines: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Return the linear model's training and test RMSE for each variant of the sequence features."""
    evaluations = {
        variant: partial(_evaluate_variant, lines.drop("seq"), variant, split_date)
        for variant in VARIANTS
    }
    return reduce(
        DataFrame.unionByName,
        run_concurrently(lines.sparkSession, evaluations).values(),
    )


def _evaluate_variant(lines: DataFrame, variant: str, split_date: date) -> DataFrame:
    dataset = Dataset.of_lines(lines, split_date, include_current=VARIANTS[variant])
    model = fit_least_squares(dataset)
    predictions_df = model.transform(
        dataset.layout.encode(dataset.rows.filter(_labels_occur_in_training(dataset)))
    )
    squared_error = F.pow(F.col("amount") - F.col("prediction"), 2)
    split_filters = {"train": is_training(split_date), "test": ~is_training(split_date)}
    return predictions_df.agg(
        F.lit(variant).alias("variant"),
        *(
            F.count_if(in_split).alias(f"{split}_rows")
            for split, in_split in split_filters.items()
        ),
        *(
            F.sqrt(F.avg(F.when(in_split, squared_error))).alias(f"{split}_rmse")
            for split, in_split in split_filters.items()
        ),
    )


def _labels_occur_in_training(dataset: Dataset) -> Column:
    """Return a predicate matching rows whose categorical values all occur in the training set.

    Least-squares predictions are undetermined for unseen values, so those rows are excluded from the comparison.
    The number of collected values is bounded by the dataset's layout. Null is treated as a distinct value.
    """
    training_labels = (
        dataset.train.unpivot([], list(LABEL_COLUMNS), "column", "label")
        .distinct()
        .collect()
    )
    all_labels_seen = F.lit(True)
    for column in LABEL_COLUMNS:
        labels = {row.label for row in training_labels if row.column == column}
        all_labels_seen &= F.when(F.isnull(column), None in labels).otherwise(
            F.col(column).isin(labels - {None})
        )
    return all_labels_seen
