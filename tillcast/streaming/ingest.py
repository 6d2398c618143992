"""Ingest export files as they arrive. Files that fail header validation are rejected without stopping the job."""

import urllib.parse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import LINE_DDL
from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_lines
from tillcast.operators.movement import collect_at_most
from tillcast.session import run_concurrently
from tillcast.sources.export_files import ExportFiles
from tillcast.sources.export_folder import read_export_files
from tillcast.sources.export_texts import parse_export_texts
from tillcast.sources.files import list_empty_files, literal_glob
from tillcast.sources.scratch import checkpoint
from tillcast.sources.tables import FILES_PER_BATCH
from tillcast.streaming.sinks import BatchAppendTable, RunningJob, StreamOutput

IDS_PER_BATCH = 1_000_000
MAX_EMPTY_FILES = IDS_PER_BATCH - FILES_PER_BATCH

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TABLE_SCHEMAS = {
    "set_aside": "file_id bigint, file_name string, missing_columns string",
    "clean_lines": f"file_id bigint, record_no bigint, {LINE_DDL}",
    "load_log": (
        "file_id bigint, file_name string, accepted boolean, records bigint, clean_records bigint, revenue double"
    ),
}


def load_log(files: ExportFiles, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each file's acceptance status, total and clean record counts, and revenue from clean records."""
    clean_amount = F.when(rules.first_failure().isNull(), rules.amount())
    file_stats = (
        files.records.select("file_id", clean_amount.alias("amount"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count("amount").alias("clean_records"),
            F.sum("amount").alias("revenue"),
        )
    )
    return (
        files.checks.select("file_id", "file_name", "accepted")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )


def _start_ingestion(
    stream: DataFrame,
    read_batch: Callable[[DataFrame, int], ExportFiles],
    output: StreamOutput,
    rules: CleaningRules,
) -> RunningJob:
    spark = stream.sparkSession
    tables = {
        name: BatchAppendTable(spark, output.path(name), ddl)
        for name, ddl in _TABLE_SCHEMAS.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = read_batch(batch_df, batch_id)
        results = {
            "set_aside": files.set_aside(),
            "clean_lines": clean_lines(files.records, rules),
            "load_log": load_log(files, rules),
        }
        run_concurrently(
            spark,
            {
                name: partial(table.write, results[name], batch_id)
                for name, table in tables.items()
            },
        )

    return output.for_each_batch(stream, process_batch, tables["load_log"].read)


def ingest_texts(
    files: DataFrame, output: StreamOutput, rules: CleaningRules = DEFAULT_RULES
) -> RunningJob:
    """Ingest a stream in which each row contains a whole file. The job's primary output is the load log."""

    def read_batch(batch_df: DataFrame, _: int) -> ExportFiles:
        parsed = parse_export_texts(batch_df)
        return ExportFiles(parsed.checks, checkpoint(parsed.records))

    return _start_ingestion(files, read_batch, output, rules)


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output: StreamOutput,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningJob:
    """Ingest CSV files as they arrive in a directory.

    Each batch has its own range of file IDs. Spark omits zero-byte files from batches, so they are detected
    by comparing the directory listing with the files rejected in earlier batches.
    """
    rejected_files = BatchAppendTable(
        spark, output.path("set_aside"), _TABLE_SCHEMAS["set_aside"]
    )

    def read_batch(batch_df: DataFrame, batch_id: int) -> ExportFiles:
        unlogged = list_empty_files(spark, input_dir).subtract(
            rejected_files.read(before=batch_id).select("file_name")
        )
        empty_files = collect_at_most(unlogged, MAX_EMPTY_FILES, "new empty files")
        paths = [
            *(path for (path,) in batch_df.collect()),
            *(urllib.parse.unquote(name) for (name,) in empty_files),
        ]
        return read_export_files(
            spark,
            list(map(literal_glob, paths)),
            first_file_id=batch_id * IDS_PER_BATCH + 1,
        )

    file_stream = spark.readStream.load(
        input_dir, "binaryFile", _BINARY_FILE_DDL, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return _start_ingestion(file_stream.select("path"), read_batch, output, rules)
