"""Column names and schemas shared by the whole library."""

LINE_COLUMNS = (
    "order_date",
    "status",
    "category",
    "qty",
    "amount",
    "ship_state",
    "segment",
)
LABEL_COLUMNS = ("category", "ship_state", "segment")

# Label for a total over all categories, states or months. Cannot collide with a case-normalized label.
OVERALL = "all"

# Marketplace export headers corresponding to LINE_COLUMNS. All seven are required.
EXPORT_HEADERS = ("Date", "Status", "Category", "Qty", "Amount", "ship-state", "B2B")

CALENDAR_FEATURES = (
    "month",
    "day_of_week",
    "week",
    "quarter",
    "is_weekend",
    "day_of_month",
)

# Lag offsets and rolling window sizes, in rows.
LAGS = {"lag_1": 1, "lag_7": 7, "lag_30": 30}
ROLLING_MEANS = {"rolling_mean_7": 7, "rolling_mean_30": 30}
ROLLING_STD_ROWS = 7
SEQUENCE_FEATURES = (*LAGS, *ROLLING_MEANS, "rolling_std_7", "ewm_7")

# Number of initial rows in a sequence for which the longest lag is undefined.
WARMUP_ROWS = max(LAGS.values())

PREPARED_COLUMNS = (*LINE_COLUMNS, *CALENDAR_FEATURES, *SEQUENCE_FEATURES)
NUMERIC_INPUTS = (*CALENDAR_FEATURES, "qty", *SEQUENCE_FEATURES)

RAW_DDL = (
    "order_date string, status string, category string, qty int, amount string, "
    "ship_state string, segment string"
)
LINE_DDL = (
    "order_date date, status string, category string, qty int, amount double, "
    "ship_state string, segment string"
)
FEATURE_DDL = ", ".join(
    [
        *(f"{name} int" for name in CALENDAR_FEATURES),
        *(f"{name} double" for name in SEQUENCE_FEATURES),
    ]
)
PREPARED_DDL = f"row_id bigint, seq bigint, {LINE_DDL}, {FEATURE_DDL}"
