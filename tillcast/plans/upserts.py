"""Incremental upserts of new and late-arriving order lines into persisted tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    FEATURE_DDL,
    LINE_COLUMNS,
    LINE_DDL,
    PREPARED_COLUMNS,
    SEQUENCE_FEATURES,
    WARMUP_ROWS,
)
from tillcast.functions.dates import year_month
from tillcast.functions.trailing import ewm_lookback_rows
from tillcast.operators.features import (
    add_calendar_features,
    add_sequence_features,
    drop_warmup,
)
from tillcast.operators.ordering import add_row_numbers
from tillcast.operators.totals import DAILY_KEYS, daily_totals
from tillcast.sources.scratch import checkpoint
from tillcast.sources.stored_table import StoredTable


def split_loads_by_arrival(
    lines: DataFrame, start_times: Sequence[datetime]
) -> dict[str, DataFrame]:
    """Split lines by ``loaded_at`` into an initial load and one load beginning at each of ``start_times``."""
    loaded_at = F.col("loaded_at")
    loads, load_id, remaining = {}, "initial", lines
    for start in sorted(start_times):
        boundary = F.lit(start.isoformat()).cast("timestamp_ntz")
        loads[load_id] = remaining.filter(loaded_at < boundary)
        load_id = start.isoformat()
        remaining = lines.filter(loaded_at >= boundary)
    return loads | {load_id: remaining}


class DailyTotalsTable:
    """Revenue and orders per date, category, state and segment. A load rewrites only the affected months."""

    DDL = "order_date date, category string, ship_state string, segment string, revenue double, orders bigint, loads int"

    def __init__(self, spark: SparkSession, path: str):
        self._stored = StoredTable(spark, path, self.DDL, "order_date")

    def read(self) -> DataFrame:
        """Return the current totals. ``loads`` is the number of loads that contributed to each row."""
        return self._stored.read()

    def merge(self, lines: DataFrame, load_id: str) -> None:
        """Add a load of order lines to the totals for their order dates, skipping an already applied ``load_id``."""
        applied_load_ids = self._stored.notes.get("applied", [])
        if load_id not in applied_load_ids:
            totals = daily_totals(lines).withColumn("loads", F.lit(1))
            self._stored.accumulate(
                totals, DAILY_KEYS, applied=[*applied_load_ids, load_id]
            )


class FeatureTable:
    """Order lines with ``seq`` and features, identified by ``key`` within each month partition.

    A late-arriving line shifts ``seq`` for all subsequent lines but changes the features of only a few
    hundred. Lines are therefore stored with their position within the month, and the journal tracks
    each month's row count. An update rewrites only the months that gain or lose lines and those whose
    lookback window overlaps such a month.
    Warm-up rows are also stored, because a late-arriving line can shift them out of the warm-up range.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "line_id"):
        ddl = f"{key} bigint, position bigint, {LINE_DDL}, {FEATURE_DDL}, previous_position bigint"
        self._stored = StoredTable(spark, path, ddl, "order_date")
        self._key = key

    @property
    def notes(self) -> dict:
        """Metadata recorded by the most recent `replace_months` call."""
        return self._stored.notes

    def read(self) -> DataFrame:
        """Return the current table, excluding warm-up rows."""
        rows, notes = self._stored.snapshot()
        return drop_warmup(
            rows.select(
                self._key,
                _position_to_seq("position", notes.get("sizes", {})),
                *PREPARED_COLUMNS,
            )
        )

    def _stored_lines(self, months: Collection[str]) -> DataFrame:
        return self._stored.read(months).select(
            self._key, *LINE_COLUMNS, F.col("position").alias("previous_position")
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Insert new lines in sequence order and return the rows that became visible or whose ``seq`` changed.

        Lines that are already stored are ignored.
        """
        previous_sizes = self.notes.get("sizes", {})
        new_lines = lines.select(self._key, *LINE_COLUMNS)
        months = self._stored.months_of(new_lines)
        if months & previous_sizes.keys():
            new_lines = checkpoint(
                new_lines.join(self._stored_lines(months), self._key, "left_anti")
            )
            months = self._stored.months_of(new_lines)
        if months:
            self.replace_months(
                months,
                self._stored_lines(months).unionByName(
                    new_lines, allowMissingColumns=True
                ),
            )
        return self._changes(months, previous_sizes)

    def replace_months(
        self, months: Collection[str], lines: DataFrame, **notes
    ) -> None:
        """Atomically overwrite the given month partitions with ``lines``."""
        previous_notes = self.notes
        lines = lines.withColumn("_month", F.trunc("order_date", "month"))
        stats = lines.groupBy("_month").agg(
            F.count("*"), F.min("amount"), F.max("amount")
        )
        stats = stats.withColumn("_month", year_month("_month")).collect()
        sizes = (
            previous_notes.get("sizes", {})
            | dict.fromkeys(months, 0)
            | {month: count for month, count, *_ in stats}
        )
        amounts = [
            *previous_notes.get("amount_range", []),
            *(amount for row in stats for amount in row[2:]),
        ]
        amount_range = [min(amounts), max(amounts)] if amounts else []
        lookback_rows = ewm_lookback_rows(*amount_range or (None, None))
        rewrite_months, rows_to_skip = _find_affected_months(
            sizes, months, lookback_rows
        )

        changed = (
            add_row_numbers(lines, self._key, ["_month"])
            .drop("_month")
            .withColumnRenamed("seq", "position")
        )
        position = F.col("previous_position")
        unchanged = self._stored_lines(
            {*rewrite_months, *rows_to_skip} - {*months}
        ).withColumn("position", position)
        rows = unchanged.filter(position > _lookup_by_month(rows_to_skip)).unionByName(
            changed, allowMissingColumns=True
        )
        features_df = add_sequence_features(
            rows.select("*", _position_to_seq("position", sizes)), memory=lookback_rows
        )
        output_df = add_calendar_features(
            features_df.filter(year_month("order_date").isin(rewrite_months))
        )
        self._stored.replace(
            output_df, rewrite_months, sizes=sizes, amount_range=amount_range, **notes
        )

    def _changes(
        self, months: Collection[str], previous_sizes: Mapping[str, int]
    ) -> DataFrame:
        later_months = [
            month
            for month in self._stored.months
            if months and month > min(months) and month not in months
        ]
        shifted = self._stored.read(later_months).withColumn(
            "previous_position", F.col("position")
        )
        previous_seq = F.zeroifnull(
            _position_to_seq("previous_position", previous_sizes)
        )
        rows = (
            self._stored.read(months)
            .union(shifted)
            .select("*", _position_to_seq("position", self.notes.get("sizes", {})))
        )
        change_kind = F.when(previous_seq <= WARMUP_ROWS, "inserted").otherwise(
            "updated"
        )
        changed = drop_warmup(rows).filter(F.col("seq") != previous_seq)
        return changed.select(
            self._key,
            change_kind.alias("change_kind"),
            "seq",
            "order_date",
            *SEQUENCE_FEATURES,
        )


def _lookup_by_month(values_by_month: Mapping[str, int]) -> Column:
    """Look up the value for each row's month, defaulting to 0. The map literal has at most one entry per month."""
    entries = ", ".join(
        f"DATE '{month}-01', {value}L" for month, value in values_by_month.items()
    )
    return (
        F.zeroifnull(
            F.expr(f"try_element_at(map({entries}), trunc(order_date, 'month'))")
        )
        if entries
        else F.lit(0)
    )


def _position_to_seq(position_col: str, sizes: Mapping[str, int]) -> Column:
    """Convert a position within a month to the global ``seq``, using each month's row count."""
    months = sorted(sizes)
    offsets = dict(
        zip(months, accumulate((sizes[month] for month in months), initial=0))
    )
    return (_lookup_by_month(offsets) + F.col(position_col)).alias("seq")


def _find_affected_months(
    sizes: Mapping[str, int], changed_months: Collection[str], lookback_rows: int
) -> tuple[list[str], dict[str, int]]:
    """Return the months to rewrite and, for each month read only for lookback, the number of rows to skip."""
    rewrite_months, affected_rows = [], 0
    for month in sorted(sizes):
        if month in changed_months or affected_rows > 0:
            rewrite_months.append(month)
        affected_rows = (
            lookback_rows if month in changed_months else affected_rows - sizes[month]
        )
    rows_to_skip, rows_needed = {}, 0
    for month in sorted(sizes, reverse=True):
        if month not in rewrite_months and rows_needed > 0:
            rows_to_skip[month] = sizes[month] - rows_needed
        rows_needed = (
            lookback_rows if month in rewrite_months else rows_needed - sizes[month]
        )
    return rewrite_months, rows_to_skip
