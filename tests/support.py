"""Helpers for building small test tables and comparing results."""

import math
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.columns import LABEL_COLUMNS, NUMERIC_INPUTS
from tillcast.models.dataset import SPLIT_DATE, Dataset
from tillcast.models.training import ModelSettings
from tillcast.sources.tables import ORDER_EXPORT, ORDER_HISTORY

DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

# Enough trees to exercise every step of training and scoring in a few seconds.
SMALL_ENSEMBLES = ModelSettings(
    forest_trees=9, forest_depth=6, boosting_rounds=4, boosting_depth=5
)

FIRST_DAY = date(2022, 1, 3)

# Sequences whose final smoothed mean is dominated by an amount hundreds or thousands of rows earlier.
EXTREME_SEQUENCES = {
    "1e40": [1e40] + [100.0] * 256,
    "1e200": [100.0] * 2000 + [1e200] + [100.0] * 1300,
    "whole range": [1.7e308] * 40 + [1e-300] * 4700,
}


def date_from_offset(days):
    """Return the date `days` days after Monday, 3 January 2022."""
    return FIRST_DAY + timedelta(days=days)


def make_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_history_rows(lines):
    """Fill in partial order lines with default values. Dates default to one line per day."""
    defaults = dict(
        status="Shipped",
        category="Socks",
        qty=1,
        amount=100.0,
        ship_state="NORTH",
        segment="B2C",
    )
    return [
        {"line_id": n + 1, "order_date": date_from_offset(n), **defaults, **line}
        for n, line in enumerate(lines)
    ]


def history(spark, lines):
    return make_df(spark, ORDER_HISTORY.ddl, make_history_rows(lines))


def make_history_from_amounts(spark, amounts):
    """Create an order history with the given amounts on consecutive days."""
    return history(spark, [{"amount": float(amount)} for amount in amounts])


def make_export_rows(rows):
    """Fill in partial raw export rows with default values that pass every validation check."""
    defaults = dict(
        order_date="04-30-22", status="Shipped", category="socks", qty=1, amount="100"
    )
    return [
        {"row_id": n + 1, **defaults, "ship_state": "north", "segment": "False", **row}
        for n, row in enumerate(rows)
    ]


def export(spark, rows):
    return make_df(spark, ORDER_EXPORT.ddl, make_export_rows(rows))


def column(df, col_name, order_by):
    """Collect the values of one column, sorted by `order_by`."""
    return [row[col_name] for row in df.orderBy(order_by).collect()]


def _sorted_rows(rows):
    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return exact_values, [
            (value is None, value if isinstance(value, float) else 0.0) for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples match within floating-point tolerance, ignoring row order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"


def reference_ols_predictions(features_df):
    """Return the model rows with predictions from an exact least-squares fit on the training split."""
    pdf = features_df.where("qty IS NOT NULL").orderBy("seq").toPandas()
    design = np.column_stack(
        [
            np.ones(len(pdf)),
            pd.get_dummies(pdf[[*NUMERIC_INPUTS, *LABEL_COLUMNS]], dtype=float),
        ]
    )
    train_mask = (pdf.order_date < SPLIT_DATE).to_numpy()
    weights = np.linalg.lstsq(design[train_mask], pdf.amount[train_mask], rcond=None)[0]
    return pdf.assign(training=train_mask, prediction=design @ weights)


def rmse(actual, prediction):
    return np.sqrt(np.mean((actual - prediction) ** 2))


def run_sql(sql, data_dir):
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view of the same name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual, sql, data_dir):
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def make_low_cardinality_dataset(spark: SparkSession) -> Dataset:
    """Build a dataset with distinct amounts and few enough feature values for trees to evaluate every threshold."""
    rng = random.Random(1)
    lines = []
    prices = {"Socks": 90, "Scarf": 170, "Coat": 300, None: 130}
    for _ in range(800):
        category = rng.choice(list(prices))
        qty = rng.randint(1, 6)
        amount = qty * prices[category] + 99 * rng.random()
        labels = {
            "category": category,
            "ship_state": rng.choice(["NORTH", "SOUTH", "EAST", None]),
        }
        lines.append(
            {
                "order_date": date_from_offset(rng.randrange(200)),
                "qty": qty,
                "amount": amount,
            }
            | labels
        )
    data = Dataset.of_lines(history(spark, lines))
    return replace(data, layout=replace(data.layout, numeric=["qty", "day_of_week"]))
