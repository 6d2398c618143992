"""Revenue reports by period and label. ``sales_df`` holds order lines or totals; ``by`` adds grouping columns.

All windows run on aggregated data, with one row per date or per label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import is_weekend, year_month, year_quarter
from tillcast.functions.numeric import top_label, ranking_key, money_sum
from tillcast.operators.totals import label_totals, aggregate_totals

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MOVING_AVERAGE_DAYS = 7

# Default number of labels in each ranking.
TOP_LABELS = 10
MATRIX_CATEGORIES = 8
SCATTER_CATEGORIES = 6

TOP_LABEL_COLUMNS = {"category": "top_category", "ship_state": "top_state"}


def monthly_totals(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue and order counts for each calendar month with sales."""
    monthly_df = aggregate_totals(
        sales_df.withColumn("_start", F.trunc("order_date", "month")), [*by, "_start"]
    )
    return monthly_df.select(
        *by, year_month("_start").alias("year_month"), "revenue", "orders"
    )


def monthly_revenue(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue for each calendar month with sales."""
    return monthly_totals(sales_df, by).drop("orders")


def quarterly_revenue(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue for each year and quarter with sales."""
    quarterly_df = aggregate_totals(
        sales_df.withColumn("_start", F.trunc("order_date", "quarter")), [*by, "_start"]
    )
    return quarterly_df.select(
        *by, year_quarter("_start").alias("year_quarter"), "revenue"
    )


def daily_revenue(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue for each date with sales. Missing dates are not filled."""
    return aggregate_totals(sales_df, [*by, "order_date"]).select(
        *by, "order_date", "revenue"
    )


def daily_trend(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return daily revenue with a moving average over the last seven observed dates (null for the first six)."""
    window = (
        Window.partitionBy(*by)
        .orderBy("order_date")
        .rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    moving_average = F.when(
        F.count("*").over(window) == MOVING_AVERAGE_DAYS, F.avg("revenue").over(window)
    )
    return daily_revenue(sales_df, by).withColumn("moving_average_7", moving_average)


def weekday_average(sales_df: DataFrame) -> DataFrame:
    """Return the mean order line amount for each day of the week."""
    day = F.col("day_of_week")
    return aggregate_totals(
        sales_df.withColumn("day_of_week", F.weekday("order_date")), ["day_of_week"]
    ).select(
        day,
        F.get(F.lit(DAY_NAMES), day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        (F.col("revenue") / F.col("orders")).alias("mean_amount"),
    )


def segment_share(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue and percentage of total revenue for the business and consumer segments."""
    share = 100 * F.col("revenue") / F.sum("revenue").over(Window.partitionBy(*by))
    return aggregate_totals(sales_df, [*by, "segment"]).select(
        *by, "segment", "revenue", share.alias("share_pct")
    )


def keep_top_by_revenue(
    totals_df: DataFrame, label_col: str, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the top ``count`` labels by revenue and add ``revenue_rank``. Expects one row per label."""
    window = Window.partitionBy(*by).orderBy(
        ranking_key(F.col(label_col), F.col("revenue"))
    )
    ranked_df = totals_df.filter(F.isnotnull(label_col)).withColumn(
        "revenue_rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("revenue_rank") <= count)


def top_labels(
    sales_df: DataFrame, label_col: str, count: int = TOP_LABELS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top non-null labels by revenue, breaking ties by ascending label."""
    return keep_top_by_revenue(
        aggregate_totals(sales_df, [*by, label_col]).select(*by, label_col, "revenue"),
        label_col,
        count,
        by,
    )


def category_month_matrix(
    sales_df: DataFrame, count: int = MATRIX_CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return monthly revenue per top category, zero-filling months in which only other top categories had sales."""
    categories_df = (
        monthly_revenue(sales_df, [*by, "category"])
        .groupBy(*by, "category")
        .agg(
            money_sum(F.col("revenue")).alias("revenue"),
            F.map_from_entries(F.collect_list(F.struct("year_month", "revenue"))).alias(
                "by_month"
            ),
        )
    )
    months = F.collect_list(F.map_keys("by_month")).over(Window.partitionBy(*by))
    return (
        keep_top_by_revenue(categories_df, "category", count, by)
        .withColumn("months", F.array_distinct(F.flatten(months)))
        .withColumn("year_month", F.explode("months"))
        .withColumn("revenue", F.zeroifnull(F.try_element_at("by_month", "year_month")))
        .select(*by, "category", "year_month", "revenue")
    )


def pivot_by_month(matrix_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot a `category_month_matrix` to one column per month, with rows and columns sorted by label."""
    return (
        matrix_df.groupBy(*by, "category")
        .pivot("year_month")
        .sum("revenue")
        .orderBy(*by, "category")
    )


def top_category_lines(
    lines_df: DataFrame,
    count: int = SCATTER_CATEGORIES,
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Return quantity and amount for each line in the top categories. A precomputed ``totals_df`` saves a scan."""
    top_categories = top_labels(
        lines_df if totals_df is None else totals_df, "category", count
    ).collect()
    filtered_df = lines_df.filter(
        F.col("category").isin([row.category for row in top_categories])
    )
    return filtered_df.select("line_id", "category", "qty", "amount")


def kpis_from_label_totals(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `sales_kpis` from the ``label_totals`` for category and state."""
    dimension = F.col("dimension")
    revenue = F.col("revenue")
    total_revenue = F.zeroifnull(F.sum(F.when(dimension == "category", revenue)))
    total_orders = F.zeroifnull(F.sum(F.when(dimension == "category", F.col("orders"))))
    return totals_df.groupBy(*by).agg(
        total_revenue.alias("revenue"),
        total_orders.alias("orders"),
        F.zeroifnull(F.try_divide(total_revenue, total_orders)).alias(
            "avg_order_value"
        ),
        *(
            top_label(F.when(dimension == name, F.col("label")), revenue).alias(alias)
            for name, alias in TOP_LABEL_COLUMNS.items()
        ),
    )


def sales_kpis(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, line count, average line value, and the top category and state by revenue."""
    return kpis_from_label_totals(
        label_totals(sales_df, list(TOP_LABEL_COLUMNS), by), by
    )


def daily_profile(sales_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, mean quantity, and the most frequent category and state for each date."""
    keys = ["order_date", *by]
    mode_cols = [label for label in TOP_LABEL_COLUMNS if label not in by]
    dimension = F.col("dimension")
    label = F.col("label")
    totals_df = (
        label_totals(sales_df, mode_cols, keys)
        if mode_cols
        else aggregate_totals(sales_df, keys)
    )

    def deduplicate_measure(measure: str) -> Column:
        return (
            F.when(dimension == mode_cols[0], F.col(measure))
            if mode_cols
            else F.col(measure)
        )

    def get_most_frequent_label(name: str) -> Column:
        return top_label(F.when(dimension == name, label), F.col("orders")).alias(name)

    return totals_df.groupBy(*keys).agg(
        money_sum(deduplicate_measure("revenue")).alias("revenue"),
        F.try_divide(
            F.sum(deduplicate_measure("units")),
            F.sum(deduplicate_measure("orders_with_qty")),
        ).alias("qty"),
        *map(get_most_frequent_label, mode_cols),
        F.weekday("order_date").alias("day_of_week"),
        F.month("order_date").alias("month"),
    )
