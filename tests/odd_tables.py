"""Small edge-case tables. All data, including the malformed values, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillcast.columns import EXPORT_HEADERS, LINE_COLUMNS, NUMERIC_INPUTS
from tillcast.sources import tables

# The last two strings sort differently by code point than by UTF-16 code unit.
CATEGORIES = [
    "T-Shirt",
    "Sandals",
    "Home Décor",
    "Nan",
    "",
    'A.`B` 16"',
    "Bags, Belts",
    "Socks",
    "Ａ",
    "😀",
    None,
]
STATES = ["NORTH", "SOUTH", "NAN", "", "D'ORVANE", "ÉLANDRI", None]
SALE_DAY = date(2021, 10, 16)

RAW_VALUES = {
    "order_date": [
        "4-3-22",
        "01-01-69",
        "12-31-68",
        "02-29-00",
        "02-29-01",
        "13-01-22",
        "0-1-22",
        "2022-04-30",
    ]
    + [" 04-30-22", "04-30-22\n", "04-30-2022", "٠٤-٣٠-٢٢", "", None],
    "status": [
        "DELIVERED",
        "Unshipped",
        'Delivered, to "x"',
        "Re-shipped\r\nagain ",
        "Shipping",
        "",
        None,
    ],
    "category": [
        " t-shirt\t",
        "men's WEAR",
        "3d  set",
        "\u2003étagère\xa0",
        "खिलौने",
        "none",
        "n/a",
        " ",
        "",
        None,
    ],
    "qty": [0, 2, 400, -1, None],
    "amount": [
        " 12.5\t",
        "+.5",
        "5.",
        "1e2",
        "1e9",
        "1e999",
        "1e-999",
        "0",
        "-5",
        "1,200",
        "12d",
        "0x1F",
        "NaN",
    ]
    + ["Infinity", "\xa012", "", None],
    "ship_state": ["\tgoa ", "na", "null", "élandri", "a\\b", "\u3000", None],
    "segment": ["True", " Yes", "b2b\t", "Y", "1", "1.0", "", None],
}


def _random_arrival_time(rng, order_date):
    delay_days = rng.choice([0, 0, 0, 1, 40, 400])
    return datetime.combine(order_date, datetime.min.time()) + timedelta(
        days=delay_days, hours=rng.choice([0, 13])
    )


def _random_order_date(rng):
    return (
        SALE_DAY
        if rng.random() < 1 / 3
        else date(2022, 7, 10) - timedelta(days=int(rng.expovariate(1 / 70)))
    )


def generate_raw_rows(count, seed=1):
    """Generate raw export rows, skewed so that a third share one date. About 20% of fields are edge cases."""
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(-count, count), count):
        order_date = _random_order_date(rng)
        defaults = [
            f"{order_date:%m-%d-%y}",
            "Shipped",
            "socks",
            1,
            f"{rng.uniform(50, 900):.2f}",
            "north",
            "False",
        ]
        fields = {
            name: rng.choice(RAW_VALUES[name]) if rng.random() < 0.2 else value
            for name, value in zip(LINE_COLUMNS, defaults)
        }
        rows.append(
            {
                "row_id": row_id,
                **fields,
                "received_at": _random_arrival_time(rng, order_date),
            }
        )
    return rows


def csv_files(seed=2):
    """Generate export files in various CSV dialects, plus several kinds of invalid file."""
    rng = random.Random(seed)
    header = ",".join(EXPORT_HEADERS)
    texts = [
        None,
        "",
        "\ufeff\n\r\n",
        header,
        header.lower() + "\n04-30-22,Shipped,socks,1,5,north,False\n",
        "Date,Status, Category,Amount\n04-30-22,Shipped,socks,5\n",
        f'\ufeff\n{header},Amount\n\n04-30-22,Shipped,NA,2.0,7,"null",,9\n04-30-22,Shipped\n,,,2.5,,,\n',
    ]
    for file_index in range(8):
        fieldnames = rng.sample([*EXPORT_HEADERS, "Remarks"], 8)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer,
            fieldnames,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=quoting,
        )
        writer.writeheader()
        for row in generate_raw_rows(40, seed + file_index):
            writer.writerow(
                {
                    "Remarks": 'a,"b"\n',
                    **dict(zip(EXPORT_HEADERS, map(row.get, LINE_COLUMNS))),
                }
            )
        texts.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    texts.append(texts[-1])
    return [
        {"file_id": n + 1, "file_name": "export.csv", "csv_text": text}
        for n, text in enumerate(texts)
    ]


def order_lines(count=900, seed=3):
    """Generate typed order lines with low-cardinality amounts, to force ties, and IDs spanning the int64 range."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        order_date = _random_order_date(rng)
        lines.append(
            {
                "line_id": rng.randrange(-(2**63), 2**63),
                "order_date": order_date,
                "status": "Shipped",
                "category": rng.choice([*CATEGORIES, *["T-Shirt"] * 8]),
                "qty": rng.choice([1, 1, 1, 0, 3, None]),
                "amount": rng.choice([100.0, 100.0, 100.0, 200.0, 0.1, 299.9]),
                "ship_state": rng.choice([*STATES, *["NORTH"] * 5]),
                "segment": rng.choice(["B2B", "B2C", "B2C"]),
                "loaded_at": _random_arrival_time(rng, order_date),
            }
        )
    lines[0] |= {"ship_state": "ONE LINE", "category": None, "qty": None}
    for line, category in zip(lines[1:3], ("Sandals", "Socks")):
        line |= {"ship_state": "TWO LINES", "category": category, "amount": 100.0}
    return lines


def saved_views():
    start, end = SALE_DAY, date(2022, 6, 1)
    filters = [
        ([], [], [], None, None),
        (None, None, ["B2B"], None, end),
        (["Socks", "Socks", None, ""], [], None, start, end),
        ([None], [], [], None, None),
        (["socks", "Unknown"], [], [], None, None),
        ([], ["ONE LINE"], [], start, None),
        ([], ["TWO LINES"], ["B2B", "B2C"], None, None),
        ([], [], [], end, start),
        ([], [], [], start, start),
        (["T-Shirt"], ["NORTH", None], ["B2C"], start, end),
    ]
    return [(view_id, *view_filters) for view_id, view_filters in enumerate(filters, 1)]


def model_weights(seed=4):
    rng = random.Random(seed)
    indicators = [
        "category_T-Shirt",
        "category_Socks",
        "category_",
        "ship_state_NORTH",
        "segment_B2C",
        "segment_B2B",
    ]
    return [
        *(("champion", name, rng.uniform(-0.1, 0.25)) for name in NUMERIC_INPUTS),
        *(
            ("champion", name, rng.uniform(-90, 90))
            for name in ("intercept", *indicators)
        ),
        ("no_intercept", "qty", -3.0),
        ("unknown_only", "lag_14", 1.0),
    ]


def whatif_requests(seed=5):
    rng = random.Random(seed)
    requests = [
        (
            request_id,
            rng.choice(
                [
                    "champion",
                    "champion",
                    "no_intercept",
                    "unknown_only",
                    "Champion",
                    None,
                ]
            ),
            rng.choice([5.0, 1.0, 0.5, 0.0, -1.0, 1e12, None]),
            rng.choice([*CATEGORIES, "socks", "Socks "]),
            rng.choice([*STATES, "MARS"]),
            rng.choice(["B2B", "B2C", "b2c", None]),
        )
        for request_id in range(150)
    ]
    return requests + rng.sample(requests, 30)


def prediction_log(seed=6):
    rng = random.Random(seed)
    noisy_pairs = [(rng.uniform(1, 900), rng.uniform(-50, 900)) for _ in range(80)]
    pairs_by_run_and_model = {
        (1, "a"): noisy_pairs + noisy_pairs[:3] + [(None, 1.0), (1.0, None)],
        (1, "twin"): noisy_pairs + noisy_pairs[:3],
        (1, "perfect"): [(actual, actual) for actual, _ in noisy_pairs],
        (2, "a"): [(5.0, 7.0)],
        (2, "twin"): [(None, None)],
        (3, "perfect"): [(0.1, 0.1)] * 3,
        (3, "a"): [(0.1, 0.3), (0.1, 0.2)],
        (4, "a"): [(0.0, 2.0), (4.0, 6.0)],
    }
    return [
        (*key, *pair, datetime(2022, 9, rng.randint(1, 3), rng.choice([0, 23])))
        for key, pairs in pairs_by_run_and_model.items()
        for pair in pairs
    ]


ROW_GENERATORS = {
    tables.ORDER_EXPORT.with_arrival(): lambda: generate_raw_rows(900),
    tables.EXPORT_FILES: csv_files,
    tables.ORDER_HISTORY.with_arrival(): order_lines,
    tables.SAVED_VIEWS: saved_views,
    tables.MODEL_WEIGHTS: model_weights,
    tables.WHATIF_REQUESTS: whatif_requests,
    tables.PREDICTION_LOG.with_arrival(): prediction_log,
}


def write_all_tables(data_dir, empty=()):
    """Write every table to `data_dir` as Parquet. Tables named in `empty` are written with no rows."""
    for table, generate_rows in ROW_GENERATORS.items():
        pq.write_table(
            make_arrow_table(table.ddl, [] if table.name in empty else generate_rows()),
            table.path(data_dir),
        )
    return str(data_dir)
