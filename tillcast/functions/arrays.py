"""Statistics of short arrays, and helpers for writing higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark otherwise re-evaluates each reference."""
    return F.transform(F.array(value), func)[0]


def last_n(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count)


def array_sum(values: Column) -> Column:
    """Return the sum of an array. Elements must be non-null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    return F.try_divide(array_sum(values), F.size(values))


def array_std(values: Column, population: bool) -> Column:
    """Return the standard deviation of a null-free array. The sample form is null for a single value."""
    sum_of_squares = bind(
        array_mean(values),
        lambda mean: F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        ),
    )
    return F.sqrt(
        F.try_divide(sum_of_squares, F.size(values) - (0 if population else 1))
    )


def array_median(values: Column) -> Column:
    """Return the median of the non-null elements, averaging the middle two for an even count."""

    def median_of_sorted(sorted_values: Column) -> Column:
        count = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(count - 1, 1))
            + F.get(sorted_values, F.shiftright(count, 1))
        ) / 2

    return bind(F.sort_array(F.array_compact(values)), median_of_sorted)
