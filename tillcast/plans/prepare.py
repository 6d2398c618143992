"""Build and write the prepared table from the raw export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillcast.operators.preparation import cached_preparation, profile
from tillcast.session import run_concurrently
from tillcast.sources.inputs import read_export
from tillcast.sources.prepared_csv import read_as_written, write_prepared
from tillcast.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The stored table, per-stage counts of kept and removed rows, and summary statistics."""

    table: DataFrame
    funnel: list[Row]
    summary: Row


def prepare(
    raw_df: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    quarantine_dir: str | None = None,
) -> PreparationResult:
    """Clean the export, remove outliers, add features, and overwrite ``output_dir`` with the result as CSV.

    If ``quarantine_dir`` is set, rejected rows are written there with their rejection reason.
    """
    spark = raw_df.sparkSession
    with cached_preparation(raw_df, rules) as preparation:
        actions = {
            "table": lambda: write_prepared(preparation.table(), output_dir),
            "funnel": lambda: preparation.funnel().collect(),
            "summary": lambda: profile(preparation.lines()).first(),
        }
        if quarantine_dir:
            actions["quarantine"] = lambda: write_table(
                preparation.rejected(), quarantine_dir
            )
        results = run_concurrently(spark, actions)

    for stage in results["funnel"]:
        log.info(
            "%-8s kept %d rows, removed %d",
            stage.stage,
            stage.rows_kept,
            stage.rows_removed,
        )
    log.info(
        "prepared table: %s",
        ", ".join(
            f"{name} {value}" for name, value in results["summary"].asDict().items()
        ),
    )
    return PreparationResult(
        read_as_written(spark, output_dir), results["funnel"], results["summary"]
    )


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    quarantine_dir: str | None = None,
) -> PreparationResult:
    """Run `prepare` on an export stored as a Parquet table or as CSV with a header."""
    return prepare(read_export(spark, input_path), output_dir, rules, quarantine_dir)
