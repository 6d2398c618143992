"""Schemas and readers for the shop's Parquet tables, and helpers for writing Parquet output."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.columns import LINE_DDL, RAW_DDL
from tillcast.errors import MissingColumnsError
from tillcast.session import run_concurrently
from tillcast.sources.files import HadoopDirectory, list_data_files, literal_glob

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


def require_columns(
    df: DataFrame, required_columns: Sequence[str], source: str = "the input"
) -> DataFrame:
    """Select the required columns in order, or raise `MissingColumnsError` listing all that are missing."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(source, missing_columns)
    return df.select(*required_columns)


@dataclass(frozen=True)
class Table:
    """An input table definition: the schema every job requires and an optional arrival timestamp column."""

    name: str
    ddl: str
    arrival: str | None = None

    def with_arrival(self) -> "Table":
        """Return a table definition whose schema also includes the arrival timestamp."""
        return Table(self.name, f"{self.ddl}, {self.arrival} timestamp_ntz")

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory, checking for the required columns and dropping all others.

        Hand-written tables may instead use JSON Lines with a ``.json`` extension. Missing fields are null.
        """
        if path.endswith(".json"):
            return spark.read.json(path, self.ddl, mode="FAILFAST")
        return require_columns(
            spark.read.parquet(path), StructType.fromDDL(self.ddl).names, path
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream Parquet files as they arrive. Existing files must have the required columns."""
        if not list_data_files(spark, path).isEmpty():
            self.read(spark, path)
        parent, name = posixpath.split(path)
        if name and HadoopDirectory(spark, parent or ".").has_file(name):
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = posixpath.join(literal_glob(parent), f"{{{literal_glob(name)}}}")
        return (
            spark.readStream.schema(self.ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )


ORDER_EXPORT = Table("order_export", f"row_id bigint, {RAW_DDL}", "received_at")
EXPORT_FILES = Table(
    "export_files", "file_id bigint, file_name string, csv_text string"
)
ORDER_HISTORY = Table("order_history", f"line_id bigint, {LINE_DDL}", "loaded_at")
SAVED_VIEWS = Table(
    "saved_views",
    "view_id bigint, categories array<string>, ship_states array<string>, segments array<string>, "
    "start_date date, end_date date",
)
MODEL_WEIGHTS = Table(
    "model_weights", "model_name string, feature string, weight double"
)
WHATIF_REQUESTS = Table(
    "whatif_requests",
    "request_id bigint, model_name string, qty double, category string, ship_state string, segment string",
)
PREDICTION_LOG = Table(
    "prediction_log",
    "run_id bigint, model_name string, actual double, prediction double",
    "logged_at",
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and read it back."""
    HadoopDirectory(df.sparkSession, path).require_replaceable("parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``output_dir/<name>``, and read them back."""
    write_tasks = {
        name: partial(write_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)
