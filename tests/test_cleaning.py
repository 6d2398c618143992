"""Tests for parsing, label normalisation and the preparation stages. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import column, export, make_df
from tillcast.errors import MissingColumnsError
from tillcast.functions import labels, parsing
from tillcast.operators.cleaning import CleaningRules, clean_lines
from tillcast.sources.tables import require_columns


def assert_maps(spark, column_fn, cases):
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


def test_status_filter_is_case_insensitive_substring_match(spark):
    statuses = [
        "Shipped",
        "DELIVERED",
        "Shipped - Returned",
        "Unshipped",
        "Shipping",
        "Cancelled",
        None,
    ]
    cleaned_df = clean_lines(export(spark, [{"status": status} for status in statuses]))
    assert column(cleaned_df, "status", "row_id") == statuses[:4]


def test_parses_dates_as_month_day_two_digit_year(spark):
    valid_cases = {
        "04-30-22": date(2022, 4, 30),
        "4-3-22": date(2022, 4, 3),
        "01-01-68": date(2068, 1, 1),
        "01-01-69": date(1969, 1, 1),
        "02-29-00": date(2000, 2, 29),
    }
    invalid_inputs = [
        "2022-04-30",
        "02-30-22",
        "04-30-2022",
        " 04-30-22",
        "04-30-22\n",
        "4-3-2",
        "junk",
        None,
    ]
    assert_maps(
        spark, parsing.parse_order_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_rules_support_custom_status_pattern_and_fallback_date_formats(spark):
    rules = CleaningRules(
        status_pattern="^Shipped$", fallback_date_formats=("yyyy-MM-dd",)
    )
    raw_df = export(
        spark,
        [{"order_date": "2022-04-30"}, {"status": "Unshipped"}, {"order_date": "junk"}],
    )
    assert column(clean_lines(raw_df, rules), "order_date", "row_id") == [
        date(2022, 4, 30)
    ]


def test_amounts_must_be_finite_positive_decimal_numbers(spark):
    texts = [
        "12.5",
        "1e3",
        " +.5\t",
        "0",
        "-5",
        "1,200",
        "12d",
        "NaN",
        "1e999",
        "Infinity",
        "0x10",
        None,
    ]
    cleaned_df = clean_lines(export(spark, [{"amount": text} for text in texts]))
    assert column(cleaned_df, "amount", "row_id") == [12.5, 1000, 0.5]


def test_quantities_must_be_integers_in_range(spark):
    invalid_cases = dict.fromkeys(["2.5", "two", "1e12", "1e999", "", None])
    assert_maps(
        spark,
        parsing.parse_quantity,
        {"2": 2, "2.0": 2, "0": 0, "-1": -1} | invalid_cases,
    )


def test_category_and_state_casing_matches_python(spark):
    texts = [
        " t-shirt ",
        "men's WEAR",
        "3d set",
        "a  b\tc",
        "\u2003éTAGÈRE\xa0",
        "ΟΔΟΣ x",
        "खिलौनेabc",
        "$1 \\",
        "",
    ]
    assert_maps(
        spark,
        labels.normalize_category,
        {text: text.strip().title() for text in texts} | {None: "Nan"},
    )
    assert_maps(
        spark,
        labels.normalize_state,
        {text: text.strip().upper() for text in texts} | {None: "NAN"},
    )


def test_only_explicit_true_values_map_to_b2b(spark):
    b2b_cases = dict.fromkeys(["True", "1", " Yes", "y", "B2B\xa0"], "B2B")
    assert_maps(
        spark,
        labels.normalize_segment,
        b2b_cases | dict.fromkeys(["False", "1.0", "", None], "B2C"),
    )


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="qty, segment"):
        require_columns(
            export(spark, []).drop("qty", "segment"), ["qty", "amount", "segment"]
        )
