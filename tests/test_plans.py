"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tillcast.operators import movement
from tillcast.operators.features import add_sequence_features
from tillcast.operators.ordering import add_row_numbers
from tillcast.queries import analysis, forecasts, preparation


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_order_lines,
        preparation.check_export_headers,
        analysis.capped_amounts,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


def test_join_side_is_broadcast_only_below_size_threshold(spark, plan_of, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(movement, "MAX_BROADCAST_BYTES", 500)
    for row_count, expect_broadcast in ((10, True), (100, False)):
        joined_df = session.range(1000).join(
            movement.broadcast_if_small(session.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == expect_broadcast


@pytest.mark.parametrize("query", [forecasts.recursive_forecast_by_state])
def test_model_lookup_uses_broadcast_join(spark, small_dir, plan_of, query):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joins = re.findall(
        r"(\w+Join).*\nLeft keys \[1\]: \[model_name",
        plan_of(query(session, small_dir)),
    )
    assert joins == ["BroadcastHashJoin"]


def test_skewed_lookup_keeps_hot_key_spread_across_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(movement, "HOT_KEYS", 2)
    df = session.range(9000, numPartitions=8).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    lookup_df = df.where("key < 8000").groupBy("key").count()
    result = (
        movement.join_skewed_lookup(df, lookup_df, ["key"], "count", 4001)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result["count"].fillna(0).value_counts().to_dict() == {
        4500: 4500,
        1: 4000,
        0: 500,
    }
    assert result.task.value_counts().max() < 1000


def test_skewed_date_is_split_across_partitions(spark):
    session, row_count = spark.newSession(), 100_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = session.range(row_count).selectExpr(
        "id AS line_id", "DATE '2021-10-16' AS order_date", "1D AS amount"
    )
    numbered_df = add_row_numbers(lines, "line_id", cell_rows=4000)
    for df, column in (
        (numbered_df, "seq"),
        (add_sequence_features(numbered_df), "ewm_7"),
    ):
        partition_stats = df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max(column)
        )
        partition_sizes = [partition.rows for partition in partition_stats.collect()]
        assert (
            sum(partition_sizes) == row_count and max(partition_sizes) < row_count / 3
        )
