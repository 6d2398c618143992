"""Output and checkpoint locations for streaming jobs, and the sinks that write to them."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.sources.files import HadoopDirectory
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import write_table

# Use RocksDB for state that grows with the input, so it is stored on disk instead of the JVM heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def clone_stream_in_new_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Clone the stream into a new session with config overrides, leaving the caller's session unchanged."""
    spark = stream_df.sparkSession
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if session.conf.get(key, None) != value
    }
    for key, value in {**inherited_conf, **conf_overrides}.items():
        session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class RunningJob:
    """Handle to a started job: its streaming queries and a reader for its main table's current contents."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output directory resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """Output directory and write settings for a single streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs on a processing-time trigger. Without one, it
    processes the available input and terminates. ``state_partitions`` sets the number of state store
    partitions for aggregations by date and label, and is fixed when the job first starts.
    """

    folder: str
    interval: str | None = None
    state_partitions: int = 4

    def path(self, table_name: str) -> str:
        """Return the path of a table in the job's output directory."""
        return f"{self.folder}/{table_name}"

    def _writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.path(f"_progress/{name}")
        ).trigger(**trigger)

    def append(self, stream_df: DataFrame, table_name: str) -> RunningJob:
        """Append a stream to a Parquet table with exactly-once semantics."""
        query = self._writer(stream_df, table_name).start(
            self.path(table_name), format="parquet"
        )
        return RunningJob(
            [query],
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
                self.path(table_name)
            ),
        )

    def upsert(
        self,
        agg_df: DataFrame,
        table_name: str,
        key_columns: Sequence[str],
        date_column: str,
    ) -> RunningJob:
        """Upsert a streaming aggregate into a table, rewriting only the month partitions each batch changes.

        No watermark is used because late rows must always be counted. The state still stays small, with
        one entry per date and label.
        """
        table = StoredTable(
            agg_df.sparkSession, self.path(table_name), agg_df.schema, date_column
        )
        cloned_df = clone_stream_in_new_session(
            agg_df, {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        )
        return self.for_each_batch(
            cloned_df,
            lambda batch_df, _: table.upsert(batch_df, key_columns),
            table.read,
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        read_output: Callable[[], DataFrame],
    ) -> RunningJob:
        """Call ``process_batch`` with each batch's new or updated rows and its ID. A restart may replay a batch."""
        return RunningJob(
            [
                self._writer(stream_df, "batches")
                .outputMode("update")
                .foreachBatch(process_batch)
                .start()
            ],
            read_output,
        )


def is_batch_applied(metadata: dict, batch_id: int) -> bool:
    """Return whether this batch was already applied to a table that records ``batch_id`` with each update."""
    return metadata.get("batch_id", -1) >= batch_id


class BatchAppendTable:
    """An append-only Parquet table partitioned by batch ID. Rewriting a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        self._reader = spark.read.schema(f"{schema_ddl}, batch_id bigint")
        self._folder = HadoopDirectory(spark, path)
        self._path = path

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        return write_table(batch_df, f"{self._path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before`` if given."""
        df = self._reader.parquet(
            *([self._path] if self._folder.has("batch_id=0") else [])
        )
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )
