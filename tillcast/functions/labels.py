"""Normalization of category, state and buyer segment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS = "B2B"
CONSUMER = "B2C"

# Lower-case values of the export's flag that mark a business buyer.
BUSINESS_FLAG_VALUES = ("true", "1", "yes", "y", "b2b")

# Placeholder for a missing category or state, case-normalized like any other label.
MISSING_LABEL = "nan"

# Every character with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ASCII_TITLE = r"\A(?:[A-Z][a-z]*+(?:[ -@]++|\z))++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``T-Shirt``, ``Men'S Wear``, ``3D Set``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each run.
    Most labels are already in title case, and a cheap regex check skips the conversion for them.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}++", " $0")
    title_cased = F.regexp_replace(F.initcap(spaced), f" (?={_CASED_LETTER})", "")
    return F.when(text.rlike(_ASCII_TITLE), text).otherwise(title_cased)


def normalize_category(text: Column) -> Column:
    """Strip and title-case; null becomes ``Nan``."""
    return title_case(strip(F.coalesce(text, F.lit(MISSING_LABEL))))


def normalize_state(text: Column) -> Column:
    """Strip and upper-case; null becomes ``NAN``."""
    return F.upper(strip(F.coalesce(text, F.lit(MISSING_LABEL))))


def normalize_segment(flag: Column) -> Column:
    """Map truthy flag values to ``B2B`` and everything else, including null, to ``B2C``."""
    return F.when(F.lower(strip(flag)).isin(*BUSINESS_FLAG_VALUES), BUSINESS).otherwise(
        CONSUMER
    )


NORMALIZERS = {
    "category": normalize_category,
    "ship_state": normalize_state,
    "segment": normalize_segment,
}
