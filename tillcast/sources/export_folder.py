"""Read export files of any size from a directory, using the same parsing rules as `export_texts`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.csv_records import describe_files, assemble_records
from tillcast.sources.export_files import (
    ExportFiles,
    check_headers,
    header_names,
    locate_fields,
    extract_field_values,
)
from tillcast.sources.files import list_input_files
from tillcast.sources.scratch import checkpoint, materialize_to_parquet

# Per-file open cost used when packing files into partitions. With Spark's 4 MB default, a task gets so few
# small exports that task startup, the Python call and the Parquet output file cost more than reading them.
FILE_OPEN_BYTES = 256 * 1024


def read_export_files(
    spark: SparkSession, paths: str | list[str], first_file_id: int = 1
) -> ExportFiles:
    """Read CSV files, directories or globs, assigning file IDs from ``first_file_id`` in file name order.

    Headers are read first, so the records of rejected files are never parsed. Only the seven required
    fields are stored.
    """
    lines = _create_read_session(spark).read.text(paths, lineSep="\n")
    # An unpartitioned window is safe here: the listing has one row per file, which Spark holds for any read anyway.
    file_id = F.row_number().over(Window.orderBy("file_name")).cast("long") + (
        first_file_id - 1
    )
    files = (
        list_input_files(lines)
        .withColumn("file_id", file_id)
        .join(describe_files(lines), "file_name", "left")
    )
    files = checkpoint(
        files.withColumn("names", header_names(F.col("header"))).drop("header")
    )
    accepted_files = locate_fields(files)
    records = assemble_records(lines, accepted_files).filter(F.col("record_no") > 0)
    return ExportFiles(
        check_headers(files),
        _parse_records(records),
        accepted_files.select("file_id", "records"),
    )


def _create_read_session(spark: SparkSession) -> SparkSession:
    """Clone the session with defaults that pack small files into fewer tasks. Caller settings take precedence."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    defaults = {
        "spark.sql.files.openCostInBytes": FILE_OPEN_BYTES,
        # Both passes must produce the same file splits, even if executors are added or removed in between.
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    for key, default in defaults.items():
        session.conf.set(key, spark.conf.get(key, None) or default)
    return session


def _parse_records(records: DataFrame) -> DataFrame:
    """Extract field values from all records, first reassembling the few that span file splits."""
    is_complete = F.col("whole")
    fragment = F.when(~is_complete, F.struct("piece", "record", "positions"))
    classified = records.withColumns(
        {"fragment": fragment, "record": F.when(is_complete, F.col("record"))}
    )
    # Parquet keeps statistics for the boolean flag, so filtering on it skips all pages without fragments.
    materialized = materialize_to_parquet(
        extract_field_values(classified.drop("piece")), "records"
    )
    fragments = F.sort_array(F.collect_list("fragment"))
    reassembled = (
        materialized.filter(~is_complete)
        .groupBy("file_id", "record_no")
        .agg(
            fragments[0]["positions"].alias("positions"),
            F.array_join(fragments["record"], "\n").alias("record"),
        )
    )
    return (
        materialized.filter(is_complete)
        .drop("fragment", "whole")
        .unionByName(extract_field_values(reassembled))
    )
