"""Data movement helpers: size-checked broadcasts and collects, repartitioning, and null-safe and skew joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.errors import TooManyRowsError

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Number of most frequent keys a skewed lookup broadcasts. Any other key matches less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 20_000


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the JSON size of all rows, which overestimates their broadcast size."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0))


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it for a shuffle join.

    Omitting ``size_bytes`` triggers a scan to estimate the size, so the input should be cheap to recompute.
    """
    if size_bytes is None:
        size_bytes = df.agg(estimate_size_bytes(df)).first()[0]
    return F.broadcast(df) if is_broadcastable(size_bytes) else df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `TooManyRowsError` if there are more than ``limit``. Never truncates."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"expected at most {limit:,} {description}")
    return rows


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, one partition per core, so Spark does not coalesce small but expensive partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count_col: str,
    max_table_rows: int,
) -> DataFrame:
    """Left-join ``rows`` to a narrow lookup table with one row per key, handling skewed join keys.

    The table's ``count_col`` holds each key's frequency in ``rows``, and ``max_table_rows`` is an upper
    bound on its row count. Hot keys use a broadcast join, so only the remaining rows are shuffled.
    Both inputs may be scanned twice, so they should be cheap to recompute.
    """
    keys = list(keys)
    if max_table_rows <= HOT_KEYS:
        return rows.join(F.broadcast(table), keys, "left")
    hot_keys_df = F.broadcast(table.orderBy(F.desc(count_col), *keys).limit(HOT_KEYS))
    return rows.join(hot_keys_df, keys).unionByName(
        rows.join(hot_keys_df, keys, "anti").join(table, keys, "left")
    )
