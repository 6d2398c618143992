"""Small numeric helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Doubles represent every integer up to this limit exactly.
MAX_EXACT_CENTS = 2**53


def sum_columns(columns: Iterable[Column]) -> Column:
    """Add columns from left to right."""
    return reduce(add, columns)


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp a non-null value to ``[lower, upper]``."""
    return F.least(F.greatest(value, lower), upper)


def money_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate function: sum monetary amounts independently of row order, so that ties are preserved.

    Whole cents are summed as integer-valued doubles, which is exact. Only fractional cents, and amounts
    or totals too large for cent precision in a double, are subject to rounding error.
    """
    cents = F.when(
        F.abs(amount) < MAX_EXACT_CENTS / 100, F.rint(amount * 100)
    ).otherwise(0.0)
    total_cents = F.sum(cents)
    remainder = F.sum(amount - cents / 100)
    return (
        total_cents / 100 + remainder
        if window is None
        else total_cents.over(window) / 100 + remainder.over(window)
    )


def ranking_key(label: Column, total: Column) -> Column:
    """Build a sort key that orders by `money_sum` total descending, breaking ties by label ascending."""
    return F.struct((-total).alias("descending_total"), label.alias("label"))


def top_label(label: Column, total: Column) -> Column:
    """Aggregate function: return the first non-null label by `ranking_key`, or null if there is none."""
    return F.min(F.when(label.isNotNull(), ranking_key(label, total)))["label"]
