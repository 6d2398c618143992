"""Model input datasets and their chronological train/test split."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS, WARMUP_ROWS
from tillcast.errors import EmptySplitError
from tillcast.functions.arrays import make_struct
from tillcast.models.layout import (
    FeatureLayout,
    indicator_name,
    collect_indicators_and_totals,
)
from tillcast.operators.features import build_daily_features, ensure_features
from tillcast.operators.ordering import renumber_rows, get_first_ids, add_row_numbers
from tillcast.operators.revenue import daily_revenue
from tillcast.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# The first date of the held-out period.
SPLIT_DATE = date(2022, 6, 1)


def build_model_rows(lines: DataFrame, include_current: bool = True) -> DataFrame:
    """Return order lines with all model features: those past the warm-up period with a non-null quantity."""
    return ensure_features(lines, include_current).filter(F.isnotnull("qty"))


def _is_model_line(lines: DataFrame) -> Column:
    """Return a predicate matching the lines that `build_model_rows` keeps, without computing features."""
    if "seq" in lines.columns:
        return F.isnotnull("qty")
    return F.isnotnull("qty") & ~F.col("line_id").isin(
        get_first_ids(lines, WARMUP_ROWS, "line_id")
    )


def _filter_model_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_model_line(lines))


def _get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric features present in a prepared table, or all of them for raw order history."""
    return [
        name for name in NUMERIC_INPUTS if name in df.columns or "seq" not in df.columns
    ]


def build_line_layout(lines: DataFrame) -> FeatureLayout:
    """Build the feature layout for `build_model_rows`, including categorical values found only in test rows."""
    return FeatureLayout.fit(_filter_model_lines(lines), _get_numeric_features(lines))


def is_training(split_date: date) -> Column:
    """Return a predicate matching rows before the held-out period."""
    return F.col("order_date") < split_date


def _train_test_counts(split_date: date) -> list[Column]:
    return [F.count_if(is_training(split_date)), F.count_if(~is_training(split_date))]


def _require_nonempty_split(
    train_count: int, test_count: int, split_date: date
) -> None:
    message = f"splitting at {split_date} gives {train_count:,} training rows and {test_count:,} test rows"
    if not (train_count and test_count):
        raise EmptySplitError(f"{message}; choose a split date inside the history")
    log.info(message)


def time_split(lines: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Assign each model row a ``side`` (train or test) and an index within it. Raise if either set is empty."""
    eligible_df = _filter_model_lines(lines)
    _require_nonempty_split(
        *eligible_df.agg(*_train_test_counts(split_date)).first(), split_date
    )
    side = F.when(is_training(split_date), "train").otherwise("test")
    split_df = eligible_df.select("line_id", "order_date", side.alias("side"))
    return add_row_numbers(split_df, "line_id", by=["side"], start=0).withColumnRenamed(
        "seq", "side_index"
    )


def get_test_rows(df: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Return the model rows in the test set, with a zero-based ``test_index``."""
    return renumber_rows(df.filter(~is_training(split_date))).withColumnRenamed(
        "seq", "test_index"
    )


def count_nonzero_features(
    df: DataFrame, layout: FeatureLayout, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Count the training and test rows with a nonzero value for each feature in the layout."""
    grouped_df = df.groupBy(
        is_training(split_date).alias("training"), *layout.indicators
    ).agg(
        F.count("*").alias("rows"),
        *(F.count_if(F.col(name) != 0).alias(name) for name in layout.numeric),
    )
    feature_counts = F.array(
        *(
            make_struct(feature=F.lit(name), rows=F.col(name))
            for name in layout.numeric
        ),
        *(
            make_struct(feature=indicator_name(name, name), rows=F.col("rows"))
            for name in layout.indicators
        ),
    )
    is_train_row = F.col("training")
    nonzero_count = F.col("rows")
    counts_df = (
        grouped_df.select(is_train_row, F.inline(feature_counts))
        .groupBy("feature")
        .agg(
            F.sum(F.when(is_train_row, nonzero_count)).alias("train_nonzero"),
            F.sum(F.when(~is_train_row, nonzero_count)).alias("test_nonzero"),
        )
    )
    slots_df = df.sparkSession.tvf.posexplode(F.lit(layout.names)).toDF(
        "slot", "feature"
    )
    return (
        slots_df.join(counts_df, "feature", "left")
        .fillna(0)
        .select("slot", *counts_df.columns)
    )


@dataclass(frozen=True)
class Dataset:
    """Model rows with a validated train/test split, reusable across fits.

    ``checksum`` is an order-independent fingerprint of the source data behind the training rows. Features are
    computed and materialized lazily, so checking whether a saved model is up to date takes only a scan.
    """

    stored_rows: Callable[[], DataFrame]
    layout: FeatureLayout
    target: str
    keys: Sequence[str]
    split_date: date
    train_rows: int
    test_rows: int
    checksum: int

    @classmethod
    def of_lines(
        cls,
        lines: DataFrame,
        split_date: date = SPLIT_DATE,
        include_current: bool = True,
    ) -> "Dataset":
        """Build a dataset for predicting line amounts from `build_line_features`. Raise if train or test is empty.

        A prepared table already has its features and is read in place, so it should be cheap to scan.
        """
        metadata = _compute_dataset_metadata(
            lines,
            _is_model_line(lines),
            _get_numeric_features(lines),
            "amount",
            ["line_id"],
            split_date,
        )
        # The same lines produce different features when their own amount is excluded.
        metadata["checksum"] += include_current

        @cache
        def load_rows() -> DataFrame:
            features_df = build_model_rows(lines, include_current).drop("status")
            return (
                features_df
                if "seq" in lines.columns
                else materialize_to_parquet(features_df, "model-rows")
            )

        return cls(load_rows, **metadata)

    @classmethod
    def of_category_days(
        cls, sales_df: DataFrame, split_date: date = SPLIT_DATE
    ) -> "Dataset":
        """Build a dataset for predicting daily revenue per category. Raise if train or test is empty."""
        daily_df = materialize_to_parquet(
            build_daily_category_rows(sales_df), "model-rows"
        )
        numeric_features = [name for name in NUMERIC_INPUTS if name in daily_df.columns]
        metadata = _compute_dataset_metadata(
            daily_df,
            F.lit(True),
            numeric_features,
            "revenue",
            ["category", "order_date"],
            split_date,
        )
        return cls(lambda: daily_df, **metadata)

    @property
    def rows(self) -> DataFrame:
        """All training and test rows with their features."""
        return self.stored_rows()

    @property
    def train(self) -> DataFrame:
        """The rows before the split date."""
        return self.rows.filter(is_training(self.split_date))

    @property
    def test(self) -> DataFrame:
        """The rows on or after the split date."""
        return self.rows.filter(~is_training(self.split_date))


def _compute_dataset_metadata(
    source_df: DataFrame,
    is_eligible: Column,
    numeric_features: Sequence[str],
    target: str,
    keys: Sequence[str],
    split_date: date,
) -> dict:
    """Compute every `Dataset` field except ``stored_rows`` in a single pass over the source data."""
    feature_columns = [
        name for name in (*NUMERIC_INPUTS, *LABEL_COLUMNS) if name in source_df.columns
    ]
    # xxhash64 skips nulls, so hash a null flag for each feature too.
    row_hash = F.xxhash64(
        *keys, "order_date", target, *feature_columns, *map(F.isnull, feature_columns)
    )
    is_train_row = is_training(split_date)
    sum_exprs = {
        "train_rows": (is_eligible & is_train_row).cast("long"),
        "test_rows": (is_eligible & ~is_train_row).cast("long"),
        "checksum": F.when(is_train_row, row_hash.cast("decimal(20)")),
    }
    indicators, totals = collect_indicators_and_totals(
        source_df, is_eligible, sum_exprs
    )
    _require_nonempty_split(totals["train_rows"], totals["test_rows"], split_date)
    return dict(
        layout=FeatureLayout(numeric_features, indicators),
        target=target,
        keys=keys,
        split_date=split_date,
        **totals,
    )


def build_daily_category_rows(sales_df: DataFrame) -> DataFrame:
    """Return daily revenue per category, with features as of the previous day."""
    return build_daily_features(
        daily_revenue(sales_df.filter(F.isnotnull("category")), ["category"]),
        ["category"],
    )
