"""Parse raw export strings into typed values. Malformed input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV field values treated as null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
CENTURY_PIVOT = "69"

_MONTH_DAY_YEAR = r"\A\d\d?-\d\d?-\d\d\z"
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_order_date(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``MM-DD-YY`` or ``M-D-YY``, falling back to each Spark datetime pattern in ``fallback_formats``."""
    year = F.substring(text, -2, 2)
    century = F.when(year >= CENTURY_PIVOT, "19").otherwise("20")
    iso_text = F.concat(century, year, F.lit("-"), F.substring_index(text, "-", 2))
    parsed = F.when(text.rlike(_MONTH_DAY_YEAR), iso_text.try_cast("date"))
    return F.coalesce(
        parsed, *(F.try_to_date(text, pattern) for pattern in fallback_formats)
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. A plain cast would also accept ``12d``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_quantity(text: Column) -> Column:
    """Parse an integer quantity, such as ``2`` or ``2.0``."""
    number = parse_number(text)
    return F.when(number % 1 == 0, number.try_cast("int"))
