"""Row numbering and selection in time order: by ``order_date``, then by a unique integer tie-breaker column.

A global window would sort a whole sequence in one task, and partitioning by date would still be skewed on
peak sales days. These operators bound the size of each window partition regardless of skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.movement import (
    broadcast_if_small,
    join_null_safe,
    estimate_size_bytes,
)
from tillcast.sources.scratch import checkpoint

# Rows are numbered in buckets of at most MAX_BUCKET_ROWS rows. The limit increases once there would be more
# than MAX_FULL_BUCKETS full buckets, so the bucket count does not grow with the table.
MAX_BUCKET_ROWS = 100_000
MAX_FULL_BUCKETS = 200_000

# Number of salted partitions per group in the first stage of selecting the latest rows.
NUM_SALTS = 256


def add_row_numbers(
    df: DataFrame,
    tie_breaker: str,
    by: Sequence[str] = (),
    start: int = 1,
    order: Sequence[str] = ("order_date",),
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``seq``, numbering each ``by`` group's rows from ``start``, sorted by ``order`` and ``tie_breaker``.

    Rows are numbered within buckets, then offset by the row count of all preceding buckets. There is initially
    one bucket per group and date; oversized buckets are split into tie-breaker ranges until none remain.
    """
    keys = [*by, *order, "_cell"]
    bucketed_df = df.withColumn("_cell", F.lit(0).cast("long"))
    stats_df = checkpoint(_compute_bucket_stats(bucketed_df, keys, tie_breaker))
    splittable_rows = F.when(F.col("_low") < F.col("_high"), F.col("_rows")).otherwise(
        0
    )
    while True:
        total_rows, largest_bucket_rows, size_bytes = stats_df.agg(
            F.sum("_rows"), F.max(splittable_rows), estimate_size_bytes(stats_df)
        ).first()
        limit = max(cell_rows, (total_rows or 0) // MAX_FULL_BUCKETS)
        if (largest_bucket_rows or 0) <= limit:
            break
        split_df = _split_oversized_buckets(
            bucketed_df,
            stats_df.filter(splittable_rows > limit),
            keys,
            tie_breaker,
            limit,
        )
        split_stats_df = _compute_bucket_stats(
            split_df.filter(F.col("_shift").isNotNull()), keys, tie_breaker
        )
        stats_df = checkpoint(
            stats_df.filter(splittable_rows <= limit).unionByName(split_stats_df)
        )
        bucketed_df = split_df.drop("_shift")

    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order, "_cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = stats_df.select(
        *keys, (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_offset")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(tie_breaker)
    )
    return (
        join_null_safe(bucketed_df, broadcast_if_small(offsets_df, size_bytes), keys)
        .withColumn("seq", F.col("_offset") + bucket_row_number + (start - 1))
        .drop("_cell", "_offset")
    )


def _compute_bucket_stats(
    bucketed_df: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    return bucketed_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.min(tie_breaker).alias("_low"),
        F.max(tie_breaker).alias("_high"),
    )


def _split_oversized_buckets(
    bucketed_df: DataFrame,
    oversized_df: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    limit: int,
) -> DataFrame:
    """Reassign rows in oversized buckets to smaller buckets; ``_shift`` is null for all other rows.

    The new bucket ID is the row ID with the low ``_shift`` bits cleared, so buckets preserve ID order
    and can be split again. Uniformly distributed IDs fill each new bucket to at most half of ``limit``.
    """
    id_span = F.col("_high").cast("decimal(20)") - F.col("_low")
    shift = F.greatest(
        F.floor(F.log2(id_span * (limit / 2) / F.col("_rows"))), F.lit(0)
    )
    shifts_df = broadcast_if_small(
        oversized_df.select(*keys, shift.cast("int").alias("_shift"))
    )
    high_bits = F.call_function(
        "shiftright", F.col(tie_breaker).cast("long"), F.col("_shift")
    )
    range_start = F.call_function("shiftleft", high_bits, F.col("_shift"))
    return join_null_safe(bucketed_df, shifts_df, keys, "left").withColumn(
        "_cell", F.coalesce(range_start, "_cell")
    )


def renumber_rows(numbered_df: DataFrame) -> DataFrame:
    """Renumber ``seq`` from 0 after filtering. Bucketing by ranges of the old ``seq`` bounds the bucket size."""
    bucketed_df = numbered_df.withColumn("_cell", F.expr(f"seq div {MAX_BUCKET_ROWS}"))
    preceding_window = Window.orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.zeroifnull(F.sum("count").over(preceding_window))
    offsets_df = (
        bucketed_df.groupBy("_cell").count().select("_cell", offset.alias("_offset"))
    )
    bucket_row_number = F.row_number().over(Window.partitionBy("_cell").orderBy("seq"))
    return (
        bucketed_df.join(offsets_df, "_cell")
        .withColumn("seq", F.col("_offset") + bucket_row_number - 1)
        .drop("_cell", "_offset")
    )


def get_first_ids(df: DataFrame, count: int, tie_breaker: str) -> list[int]:
    """Return the tie-breaker values of the earliest ``count`` rows."""
    earliest_df = (
        df.select("order_date", tie_breaker)
        .orderBy("order_date", tie_breaker)
        .limit(count)
    )
    return [row[tie_breaker] for row in earliest_df.collect()]


def select_trailing_days(
    days_df: DataFrame, count: int, by: Sequence[str]
) -> DataFrame:
    """Select the dates containing each group's last ``count`` rows, given its daily ``orders`` counts."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("order_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    later_rows = F.sum("orders").over(running_window) - F.col("orders")
    return (
        days_df.withColumn("_later", later_rows)
        .filter(F.col("_later") < count)
        .select(*by, "order_date")
    )


def join_days(
    lines_df: DataFrame, days_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join lines to a small set of dates, filtering on the earliest date to enable predicate pushdown."""
    days_df = checkpoint(days_df)
    min_date, size_bytes = days_df.agg(
        F.min("order_date"), estimate_size_bytes(days_df)
    ).first()
    recent_df = lines_df.filter(F.col("order_date") >= (min_date or date.max))
    return join_null_safe(recent_df, broadcast_if_small(days_df, size_bytes), keys)


def keep_last_n_rows(
    df: DataFrame, count: int, tie_breaker: str, by: Sequence[str]
) -> DataFrame:
    """Keep each group's last ``count`` rows and add a ``recency`` rank, where 1 is the latest.

    The latest rows are first selected per salt, so each group's final window partition has
    at most ``NUM_SALTS * count`` rows.
    """

    def keep_latest(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("order_date"), F.desc(tie_breaker)
        )
        return input_df.withColumn("recency", F.row_number().over(window)).filter(
            F.col("recency") <= count
        )

    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(tie_breaker), F.lit(NUM_SALTS))
    )
    return keep_latest(keep_latest(salted_df, [*by, "_salt"]).drop("_salt"), by)


def get_latest_rows(
    df: DataFrame, count: int, tie_breaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's last ``count`` rows with their ``recency``. Only rows on its trailing dates are shuffled."""
    keys = [*by, "order_date"]
    days_df = select_trailing_days(
        df.groupBy(*keys).agg(F.count("*").alias("orders")), count, by
    )
    return keep_last_n_rows(join_days(df, days_df, keys), count, tie_breaker, by)
