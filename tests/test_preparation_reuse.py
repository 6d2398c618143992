"""Tests for preparation outputs, which reuse the same parsed raw text. The edge-case labels are synthetic."""

from datetime import date

from tests.support import assert_same_rows, export
from tillcast.columns import LABEL_COLUMNS, WARMUP_ROWS
from tillcast.plans.prepare import prepare

EDGE_CASE_ROWS = [
    {"row_id": 41, "category": None, "ship_state": None, "segment": None, "qty": None},
    {"row_id": 42, "category": "", "ship_state": " ", "segment": ""},
    *[
        {
            "row_id": 43,
            "category": " t-SHIRT\xa0",
            "ship_state": "south ",
            "segment": " Yes",
        }
    ]
    * 2,
    {"row_id": 44, "category": "T-Shirt", "ship_state": "SOUTH"},
    {"row_id": 45, "category": "cancelled", "status": None},
    {"row_id": 46, "category": "undated", "order_date": None},
    {"row_id": 47, "category": "outlier", "amount": "1e9"},
]


def test_normalizes_labels_of_null_empty_and_duplicate_rows(spark, tmp_path):
    prepared = prepare(
        export(spark, [{"category": "warm-up"}] * WARMUP_ROWS + EDGE_CASE_ROWS),
        str(tmp_path),
    )
    assert_same_rows(
        prepared.table.select("row_id", *LABEL_COLUMNS),
        [
            (41, "Nan", "NAN", "B2C"),
            (42, "", "", "B2C"),
            *[(43, "T-Shirt", "SOUTH", "B2B")] * 2,
        ]
        + [(44, "T-Shirt", "SOUTH", "B2C")],
    )
    assert prepared.summary == (
        5,
        20,
        date(2022, 4, 30),
        date(2022, 4, 30),
        3,
        3,
        100,
        1,
    )
    assert [stage.rows_kept for stage in prepared.funnel] == [38, 37, 36, 36, 35, 5]


def test_empty_export_returns_empty_table_and_summary(spark, tmp_path):
    prepared = prepare(export(spark, []), str(tmp_path))
    assert prepared.table.isEmpty() and prepared.summary == (
        0,
        20,
        None,
        None,
        0,
        0,
        None,
        0,
    )
