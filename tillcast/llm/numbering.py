"""Assign consecutive row numbers across an entire DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.scratch import materialize_to_parquet

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id in the upper bits.
ROW_OFFSET_BITS = 33


def exclusive_prefix_sum(value_col: str, order_col: str) -> Column:
    """Sum ``value_col`` over all preceding rows. Use only on tables with one row per partition or file."""
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with a zero-based ``number`` in the given order, and the row count.

    Rows are range-partitioned, sorted and materialized so that task retries cannot change the numbering. The
    input partition id is the last sort key, which spreads heavily skewed keys across many partitions.
    """
    sort_keys = {
        f"key_{i}": key for i, key in enumerate([*order_by, F.spark_partition_id()])
    }
    keyed_df = df.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize_to_parquet(
        sorted_df.select("row", F.monotonically_increasing_id().alias("place")),
        "sorted",
    )
    indexed_df = indexed_df.withColumn("range", F.shiftright("place", ROW_OFFSET_BITS))

    offsets_df = (
        indexed_df.groupBy("range")
        .count()
        .select("range", exclusive_prefix_sum("count", "range").alias("start"))
    )
    row_number = F.col("start") + F.col("place").bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    # Safe to broadcast: ``offsets_df`` has one row per shuffle partition, regardless of table size.
    return (
        indexed_df.join(F.broadcast(offsets_df), "range").select(
            "row", row_number.alias("number")
        ),
        indexed_df.count(),
    )
