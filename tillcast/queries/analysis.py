"""Descriptive queries on the order history."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import correlation, distributions, revenue
from tillcast.operators.features import build_line_features
from tillcast.plans import analysis
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import ORDER_HISTORY


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return revenue.monthly_revenue(ORDER_HISTORY.load(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its moving average over seven observed days."""
    return revenue.daily_trend(ORDER_HISTORY.load(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per year and quarter."""
    return revenue.quarterly_revenue(ORDER_HISTORY.load(spark, data_dir))


def weekday_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order line amount by day of week."""
    return revenue.weekday_average(ORDER_HISTORY.load(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share for the business and consumer segments."""
    return revenue.segment_share(ORDER_HISTORY.load(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return revenue.top_labels(ORDER_HISTORY.load(spark, data_dir), "category")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue."""
    return revenue.top_labels(ORDER_HISTORY.load(spark, data_dir), "ship_state")


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the top eight categories as a dense category-by-month grid."""
    return revenue.category_month_matrix(ORDER_HISTORY.load(spark, data_dir))


def top_category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and amount of every line in the top six categories by revenue."""
    return revenue.top_category_lines(ORDER_HISTORY.load(spark, data_dir))


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's total amount, mean quantity, and most frequent category and state."""
    return revenue.daily_profile(ORDER_HISTORY.load(spark, data_dir)).withColumnRenamed(
        "revenue", "amount"
    )


def capped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's original amount and its amount capped at the 99th percentile."""
    return distributions.cap_amounts(
        ORDER_HISTORY.load(spark, data_dir).select("line_id", "amount")
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of capped amounts with 60 equal-width bins."""
    return distributions.amount_histogram(ORDER_HISTORY.load(spark, data_dir))


def approx_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount histogram using an approximate percentile as the cap."""
    return distributions.approx_amount_histogram(ORDER_HISTORY.load(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gaussian kernel density estimate of capped amounts at 300 points."""
    return distributions.amount_density(ORDER_HISTORY.load(spark, data_dir))


def approx_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density to within 1% of its peak value, at a cost nearly independent of row count."""
    return distributions.amount_density(
        ORDER_HISTORY.load(spark, data_dir), exact=False
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and 99th percentiles per category and month, with rollups over each."""
    return distributions.approx_amount_quantiles(ORDER_HISTORY.load(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations between amount, quantity, calendar and sequence features."""
    return correlation.correlation_matrix(
        build_line_features(ORDER_HISTORY.load(spark, data_dir))
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis job and return the row count and control total of each output table."""
    return analysis.run(
        spark, ORDER_HISTORY.path(data_dir), new_scratch_path(spark, "analysis")
    )
