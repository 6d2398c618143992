"""Queries on the raw export: ingestion, cleaning and the prepared table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import cleaning, outliers
from tillcast.operators.preparation import Preparation, cached_preparation, profile
from tillcast.operators.revenue import monthly_totals
from tillcast.plans import ingest, prepare
from tillcast.plans.refresh import RefreshPipeline
from tillcast.sources.export_files import ExportFiles
from tillcast.sources.export_texts import parse_export_texts
from tillcast.sources.prepared_csv import read_prepared, write_prepared
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import EXPORT_FILES, ORDER_EXPORT, SAVED_VIEWS, write_table


def _load_export_files(spark: SparkSession, data_dir: str) -> ExportFiles:
    return parse_export_texts(EXPORT_FILES.load(spark, data_dir))


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file for the seven required columns and list any that are missing."""
    return _load_export_files(spark, data_dir).checks.drop("file_name")


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of all accepted export files into one raw table."""
    return ingest.ingest(
        _load_export_files(spark, data_dir), new_scratch_path(spark, "raw")
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfilled rows with a valid date and a positive amount, casting types and normalising labels."""
    return cleaning.clean_lines(ORDER_EXPORT.load(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling to its normalised label and count its occurrences."""
    return cleaning.count_label_spellings(ORDER_EXPORT.load(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier fences for the cleaned amounts, and summarise the outliers."""
    return Preparation(ORDER_EXPORT.load(spark, data_dir)).fence_report()


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from single-pass approximate quartiles, with an exact count of lines outside them."""
    valid_df = cleaning.parse_valid_lines(ORDER_EXPORT.load(spark, data_dir))
    return outliers.fence_report(valid_df, outliers.approx_fences(valid_df)).drop(
        "outlier_revenue"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each preparation stage."""
    return Preparation(ORDER_EXPORT.load(spark, data_dir)).funnel()


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected raw rows, each with the first rule it fails."""
    rejected_df = Preparation(ORDER_EXPORT.load(spark, data_dir)).rejected()
    return write_table(rejected_df, new_scratch_path(spark, "quarantine"))


def prepared_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prepared table: size, date range, distinct label counts, mean amount and null count."""
    return profile(Preparation(ORDER_EXPORT.load(spark, data_dir)).lines())


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the table it writes."""
    return prepare.run(
        spark, ORDER_EXPORT.path(data_dir), new_scratch_path(spark, "prepared")
    ).table


def reload_prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the prepared table through CSV and return it as a downstream job would read it."""
    output_dir = new_scratch_path(spark, "prepared")
    with cached_preparation(ORDER_EXPORT.load(spark, data_dir)) as preparation:
        write_prepared(preparation.table(), output_dir)
    return read_prepared(spark, output_dir)


def export_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw export, then aggregate monthly revenue and orders from the stored prepared table only."""
    monthly_df = monthly_totals(reload_prepared_sales(spark, data_dir))
    return write_table(monthly_df, new_scratch_path(spark, "monthly-revenue"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job from the raw files to the dashboard, and return the control totals of their output."""
    saved_views_df = SAVED_VIEWS.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh")
    return RefreshPipeline(
        spark, lambda: _load_export_files(spark, data_dir), saved_views_df, output_dir
    ).run()
