"""Load raw export files into one table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.export_files import ExportFiles
from tillcast.sources.export_folder import read_export_files
from tillcast.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)


def ingest(files: ExportFiles, output_dir: str) -> DataFrame:
    """Write the ``records``, ``set_aside`` and ``load_log`` tables, and return the stored records.

    The load log has one row per file, including empty files. All tables are overwritten, so the job
    is idempotent.
    """
    records_df = write_table(files.records, f"{output_dir}/records")
    counts_df = (
        records_df.groupBy("file_id").agg(F.count("*").alias("records"))
        if files.counts is None
        else files.counts
    )
    tables = {
        "load_log": files.checks.join(counts_df, "file_id", "left").fillna(0),
        "set_aside": files.set_aside(),
    }
    written_tables = write_tables(records_df.sparkSession, tables, output_dir)
    if rejected_count := written_tables["set_aside"].count():
        log.warning(
            "%d files lack required columns; they are listed in %s/set_aside",
            rejected_count,
            output_dir,
        )
    return records_df


def run(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Run `ingest` on a directory of CSV files, parsing each file with its own header."""
    return ingest(read_export_files(spark, input_path), output_dir)
