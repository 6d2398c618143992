"""Parquet tables with atomic updates for incremental jobs.

Overwriting Parquet in place loses data if the job fails mid-write. Instead, an update writes the affected
month partitions to a new directory, then commits a journal entry that maps each month to its directory.
Until that entry is committed, readers and reruns see the previous version of the table.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.columns import OVERALL
from tillcast.functions.dates import year_month
from tillcast.operators.movement import join_null_safe
from tillcast.sources.files import HadoopDirectory, Journal
from tillcast.sources.scratch import checkpoint

_JOURNAL_DIR = "_journal"
_PARTITION_COLUMN = "stored_month"


class StoredTable:
    """A table partitioned by the month of ``date_column``, or stored as one partition if none is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        date_column: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._date_column = date_column
        self._folder = HadoopDirectory(spark, path)
        self._journal = Journal(spark, f"{path}/{_JOURNAL_DIR}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the schema recorded in its journal."""
        state = Journal(spark, f"{path}/{_JOURNAL_DIR}").latest()
        if state is None:
            raise FileNotFoundError(f"there is no stored table at {path}")
        return cls(spark, path, state["schema"], state["date_column"])

    def _state(self) -> dict:
        return self._journal.latest() or {"folders": {}, "notes": {}}

    def _month(self) -> Column:
        return year_month(self._date_column) if self._date_column else F.lit(OVERALL)

    @property
    def months(self) -> list[str]:
        """The non-empty month partitions, such as ``2022-04``, in ascending order."""
        return sorted(self._state()["folders"])

    @property
    def notes(self) -> dict:
        """The metadata of the latest commit, such as the ID of the batch it applied."""
        return self._state()["notes"]

    def months_of(self, rows: DataFrame) -> set[str]:
        """Return the month partitions that ``rows`` would be written to."""
        return {
            month
            for (month,) in rows.select(self._date_column)
            .distinct()
            .select(self._month())
            .collect()
        }

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given months."""
        return self.snapshot(months)[0]

    def snapshot(self, months: Collection[str] | None = None) -> tuple[DataFrame, dict]:
        """Return the rows and `notes` from the same table version, even during a concurrent update."""
        state = self._state()
        paths = [
            f"{self._path}/{data_dir}/{_PARTITION_COLUMN}={month}"
            for month, data_dir in state["folders"].items()
            if months is None or month in months
        ]
        return self._spark.read.schema(self._schema).parquet(*paths), state["notes"]

    def superseded_paths(self) -> list[str]:
        """List the partition directories that only earlier table versions reference.

        A job cleans up only the directories it wrote, so each restart leaves some behind. They can be
        deleted once no reader is still using an old version.
        """
        referenced = {
            partition
            for entry in self._journal.entries()
            for partition in entry["folders"].items()
        }
        stale = (
            f"{data_dir}/{_PARTITION_COLUMN}={month}"
            for month, data_dir in referenced - self._state()["folders"].items()
        )
        return [
            f"{self._path}/{name}" for name in sorted(stale) if self._folder.has(name)
        ]

    def replace(
        self, rows: DataFrame, months: Collection[str] | None = None, **notes
    ) -> None:
        """Atomically overwrite the whole table, or the given month partitions, with ``rows``."""
        previous_dirs = self._state()["folders"]
        new_dir = self._folder.make_subfolder("rows")
        rows_with_month = rows.select(
            *self._schema.names, self._month().alias(_PARTITION_COLUMN)
        )
        rows_with_month.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{new_dir}"
        )

        entries = (name.partition("=") for name in self._folder.names_in(new_dir))
        written = {
            month: new_dir for key, _, month in entries if key == _PARTITION_COLUMN
        }
        retained = {
            month: path
            for month, path in previous_dirs.items()
            if months is not None and month not in months
        }
        table_metadata = {
            "schema": self._schema.toDDL(),
            "date_column": self._date_column,
        }
        self._journal.append(
            {**table_metadata, "folders": retained | written, "notes": notes}
        )
        # Retain the previous version for in-flight readers.
        self._folder.discard_own_subfolders(keep={new_dir, *previous_dirs.values()})

    def _merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict,
    ) -> None:
        if not self._date_column:
            self.replace(merge_fn(self.read(), changes), **notes)
            return
        changes = checkpoint(changes)
        months = self.months_of(changes)
        merged = merge_fn(self.read(months), changes).withColumn(
            _PARTITION_COLUMN, self._month()
        )
        self.replace(merged.hint("rebalance", _PARTITION_COLUMN), months, **notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows to their month partitions."""
        self._merge(rows.select(*self._schema.names), DataFrame.unionByName, notes)

    def upsert(self, changes: DataFrame, keys: Sequence[str], **notes) -> None:
        """Upsert ``changes`` on ``keys``, replacing matching rows and inserting new ones."""

        def upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return join_null_safe(
                existing, incoming.select(*keys), keys, "left_anti"
            ).unionByName(incoming)

        self._merge(changes, upsert_rows, notes)

    def accumulate(self, changes: DataFrame, keys: Sequence[str], **notes) -> None:
        """Merge ``changes`` on ``keys``, summing the non-key columns of matching rows and inserting new rows."""
        measures = [field for field in self._schema if field.name not in keys]
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]

        def sum_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.unionByName(incoming).groupBy(*keys).agg(*sum_exprs)

        self._merge(changes.select(*self._schema.names), sum_by_key, notes)
