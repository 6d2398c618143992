"""Scalable exact and approximate quantiles.

Spark's exact ``percentile`` gathers every distinct value in one task. This module builds a histogram
instead and recursively refines only the bins containing a target rank, until each holds a single
value. Every pass is one scan with a partial aggregate of bounded size, and the data is never sorted.
Prices with cent precision take two passes.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Bins per factor of e in the first pass, giving fewer than 100,000 bins across all finite doubles.
LOG_BINS = 64
# Sub-bins per bin in each refinement pass.
SUB_BINS = 8192

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.001


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of ``rows`` values from ``low`` to ``high``, beginning at the zero-based rank ``start``."""

    start: int
    rows: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.rows


def _sketch_error_budget(rank_error: float) -> float:
    """Return the per-sketch relative error: half of ``rank_error``, leaving headroom for merging many sketches."""
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    return rank_error / 2


def sketch_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Aggregate a column into an array of approximate quantiles, each within ``rank_error`` of its true rank."""
    return F.percentile_approx(
        column, list(probabilities), math.ceil(1 / _sketch_error_budget(rank_error))
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    rank_error: float = RANK_ERROR,
) -> list[float | None]:
    """Estimate quantiles in a single scan. Those at 0 and 1 are exact; all are None if there are no values."""
    estimates = df.approxQuantile(
        column, list(map(float, probabilities)), _sketch_error_budget(rank_error)
    )
    return estimates or [None] * len(probabilities)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> list[float | None]:
    """Compute exact quantiles by linear interpolation at positions ``p * (n - 1)`` of the sorted finite values.

    ``weight`` names an optional frequency weight column. All results are None if there are no finite values.
    """
    value = F.col("value")
    row_weight = F.col(weight) if weight else F.lit(1)
    values_df = df.select(
        F.col(column).cast("double").alias("value"), row_weight.alias("times")
    )
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * LOG_BINS)
    bins = _rank_bins(
        _count_bins(values_df.filter(F.abs(value) < math.inf), log_bin), 0
    )
    if not bins:
        return [None] * len(probabilities)

    last_rank = bins[-1].start + bins[-1].rows - 1
    positions = [probability * last_rank for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, bins, ranks)
    return [_interpolate(values_by_rank, position) for position in positions]


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: set[int]
) -> dict[int, float]:
    values_by_rank, bins_to_split = {}, set()
    for rank in ranks:
        target_bin = next(candidate for candidate in bins if candidate.holds(rank))
        if rank == target_bin.start or target_bin.low == target_bin.high:
            values_by_rank[rank] = target_bin.low
        else:
            bins_to_split.add(target_bin)
    if bins_to_split:
        values_by_rank |= _find_values_at_ranks(
            values_df,
            _split_bins(values_df, list(bins_to_split)),
            ranks - values_by_rank.keys(),
        )
    return values_by_rank


def _split_bins(values_df: DataFrame, parents: list[_Bin]) -> list[_Bin]:
    """Split the parent bins into sub-bins and count their values in a single scan."""
    value = F.col("value")
    sub_bins = [
        F.when(
            value.between(parent.low, parent.high),
            F.floor((value - parent.low) / (parent.high - parent.low) * SUB_BINS)
            + index * (SUB_BINS + 1),
        )
        for index, parent in enumerate(parents)
    ]
    bin_stats = [
        row
        for row in _count_bins(values_df, F.coalesce(*sub_bins))
        if row.bin is not None
    ]
    return [
        child
        for parent in parents
        for child in _rank_bins(
            (row for row in bin_stats if parent.low <= row.low <= parent.high),
            parent.start,
        )
    ]


def _count_bins(values_df: DataFrame, bin_id: Column) -> list[Row]:
    aggregates = (
        F.sum("times").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return values_df.groupBy(bin_id.alias("bin")).agg(*aggregates).collect()


def _rank_bins(bin_stats: Iterable[Row], start_rank: int) -> list[_Bin]:
    bins = []
    for _, row_count, low, high in sorted(bin_stats):
        bins.append(_Bin(start_rank, row_count, low, high))
        start_rank += row_count
    return bins
