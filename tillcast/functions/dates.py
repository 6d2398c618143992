"""Calendar features and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0. ``day_of_week`` starts at Monday = 0."""
    return (day_of_week >= SATURDAY).cast("int")


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return the six calendar features of a date. Monday is 0, and weeks are ISO weeks."""
    return {
        "month": F.month(date_col),
        "day_of_week": F.weekday(date_col),
        "week": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
        "is_weekend": is_weekend(F.weekday(date_col)),
        "day_of_month": F.dayofmonth(date_col),
    }


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year-month label, such as ``2022-04``."""
    return F.date_format(date_col, "yyyy-MM")


def year_quarter(date_col: Column | str) -> Column:
    """Format a date as a year-quarter label, such as ``2022Q2``."""
    return F.date_format(date_col, "yyyy'Q'Q")
