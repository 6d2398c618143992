"""Define the names and order of a model's features, and encode rows to match."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS
from tillcast.functions.arrays import make_struct
from tillcast.functions.numeric import sum_columns
from tillcast.operators.movement import collect_at_most
from tillcast.sources.files import Journal

# A model stores a weight or split candidates for every feature, so the feature count must be bounded.
MAX_INDICATORS = 100_000

COMPACT_INPUTS_COLUMN = "_compact_inputs"


def indicator_name(column: str, label: Column | str) -> Column:
    """Return the one-hot feature name for a categorical value, e.g. ``category_Socks``, or null for a null value."""
    return F.concat(F.lit(f"{column}_"), label)


def collect_indicators_and_totals(
    df: DataFrame, is_eligible: Column, sum_exprs: Mapping[str, Column]
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Collect sorted indicator names per column from eligible rows, and total ``sum_exprs`` over all rows, in one pass."""
    categorical_columns = [name for name in LABEL_COLUMNS if name in df.columns]
    combinations_df = df.groupBy(
        *(F.when(is_eligible, F.col(name)).alias(name) for name in categorical_columns)
    ).agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    # Every combination also contributes to an entry with a null column, which holds the grand totals.
    entries = [
        make_struct(column=F.lit(name), indicator=indicator_name(name, name))
        for name in categorical_columns
    ]
    total_entry = make_struct(column=F.lit(None), indicator=F.lit(""))
    exploded_df = combinations_df.select(
        F.inline(F.array(total_entry, *entries)), *sum_exprs
    ).dropna(subset="indicator")
    sums_df = exploded_df.groupBy("column", "indicator").agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    rows = collect_at_most(
        sums_df, MAX_INDICATORS, "distinct labels in a model's inputs"
    )
    indicators = {
        name: sorted(row.indicator for row in rows if row.column == name)
        for name in categorical_columns
    }
    return indicators, {
        name: sum(int(row[name] or 0) for row in rows if row.column is None)
        for name in sum_exprs
    }


@dataclass(frozen=True)
class FeatureLayout:
    """Feature order: numeric features, then a sorted block of one-hot indicators per categorical column.

    Encoding never fails or adds a slot: a missing or null numeric value becomes 0, and a missing, null or
    unseen categorical value becomes an all-zero block.
    """

    numeric: Sequence[str]
    indicators: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_features: Sequence[str] | None = None
    ) -> "FeatureLayout":
        """Create an indicator for each categorical value in ``df``. ``numeric_features`` defaults to those in ``df``."""
        indicators, _ = collect_indicators_and_totals(
            df, F.lit(True), {"rows": F.lit(1)}
        )
        return cls(
            list(
                numeric_features
                or (name for name in NUMERIC_INPUTS if name in df.columns)
            ),
            indicators,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the layout so that other jobs can apply the same encoding."""
        Journal(spark, path).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureLayout":
        """Load the latest layout saved at ``path``."""
        saved = Journal(spark, path).latest()
        if saved is None:
            raise FileNotFoundError(f"no layout was saved at {path}")
        return cls(**saved)

    @property
    def names(self) -> list[str]:
        """The feature names in slot order."""
        return [
            *self.numeric,
            *(name for block in self.indicators.values() for name in block),
        ]

    def _numbers(self, df: DataFrame) -> list[Column]:
        return [
            F.zeroifnull(name) if name in df.columns else F.lit(0)
            for name in self.numeric
        ]

    def _index_labels(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Add each categorical value's index in its block, or the block size if not found. Skip empty blocks."""
        index_columns = {
            column: f"_{column}_place"
            for column, block in self.indicators.items()
            if block
        }
        for column, index_column in index_columns.items():
            label = column if column in df.columns else F.lit(None)
            indexer = StringIndexerModel.from_labels(
                self.indicators[column], "_indicator", index_column, "keep"
            )
            df = indexer.transform(
                df.withColumn("_indicator", indicator_name(column, label))
            )
        return df.drop("_indicator"), index_columns

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column used for MLlib training and scoring."""
        indexed_df, index_columns = self._index_labels(df)
        one_hot_columns = [f"_{column}_block" for column in index_columns]
        if index_columns:
            encoder = OneHotEncoder(
                inputCols=list(index_columns.values()),
                outputCols=one_hot_columns,
                dropLast=True,
            )
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        numeric_exprs = {
            f"_{name}": value for name, value in zip(self.numeric, self._numbers(df))
        }
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_columns], outputCol="features"
        )
        return assembler.transform(indexed_df.withColumns(numeric_exprs)).drop(
            *numeric_exprs, *index_columns.values(), *one_hot_columns
        )

    def compact(self, df: DataFrame) -> DataFrame:
        """Add the ``COMPACT_INPUTS_COLUMN`` array: numeric features, then category indices instead of one-hot blocks."""
        indexed_df, index_columns = self._index_labels(df)
        features = F.array(
            *(value.cast("double") for value in self._numbers(df)),
            *index_columns.values(),
        )
        return indexed_df.withColumn(COMPACT_INPUTS_COLUMN, features).drop(
            *index_columns.values()
        )

    def plain(
        self, source: DataFrame | Column, available_columns: Sequence[str]
    ) -> Column:
        """Build a struct of numeric features and indicator names from the available columns of a DataFrame or struct."""
        columns = {
            name: source[name] if name in available_columns else F.lit(None)
            for name in (*self.numeric, *self.indicators)
        }
        numeric_exprs = (
            F.zeroifnull(columns[name].cast("double")) for name in self.numeric
        )
        indicator_exprs = (
            F.make_valid_utf8(indicator_name(name, columns[name]))
            for name, block in self.indicators.items()
            if block
        )
        return F.struct(
            *(
                value.alias(f"_{index}")
                for index, value in enumerate((*numeric_exprs, *indicator_exprs))
            )
        )

    def compact_plain(self, features: pa.StructArray) -> np.ndarray:
        """Convert the output of `plain` to the `compact` encoding inside a task."""
        fields = features.flatten()
        for index, block in enumerate(
            filter(None, self.indicators.values()), len(self.numeric)
        ):
            fields[index] = pc.index_in(
                fields[index], pa.array(block, fields[index].type)
            ).fill_null(len(block))
        return np.array([field.to_numpy() for field in fields], float).T

    def describe(self, df: DataFrame) -> DataFrame:
        """Add columns describing the encoding: each categorical value's slot, ``nonzero_inputs`` and ``width``."""
        indexed_df, index_columns = self._index_labels(df)
        slots, offset = {}, len(self.numeric)
        for column, block in self.indicators.items():
            index = F.col(index_columns[column]).cast("int") if block else F.lit(0)
            slots[f"{column}_slot"] = F.when(index < len(block), index + offset)
            offset += len(block)
        nonzero_flags = [
            *(value != 0 for value in self._numbers(df)),
            *(F.isnotnull(name) for name in slots),
        ]
        counts = {
            "nonzero_inputs": sum_columns(flag.cast("int") for flag in nonzero_flags),
            "width": F.lit(offset),
        }
        return (
            indexed_df.withColumns(slots)
            .withColumns(counts)
            .drop(*index_columns.values())
        )
