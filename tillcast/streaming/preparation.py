"""Incrementally update the prepared table to match a full batch run over all raw lines received so far.

New data can affect historical rows in two ways: a late line shifts the sequence numbers, and any line can
move the outlier fences, adding or removing old lines. Counts per month and amount give both the exact
quartiles and the affected months without scanning old lines. Only the month partitions that gain or lose
a line are read and rebuilt.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import LINE_DDL
from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_lines
from tillcast.operators.outliers import Fences, exact_fences, remove_outliers
from tillcast.plans.upserts import FeatureTable
from tillcast.session import run_concurrently
from tillcast.sources.scratch import checkpoint
from tillcast.sources.stored_table import StoredTable
from tillcast.streaming.sinks import RunningJob, StreamOutput, is_batch_applied

_TALLY_DDL = "month_start date, amount double, count bigint"


class IncrementalPreparation:
    """Maintains the ``clean_lines`` and ``amount_tally`` tables, then updates ``prepared`` from them."""

    def __init__(
        self,
        spark: SparkSession,
        output: StreamOutput,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._rules = rules
        self._lines = StoredTable(
            spark,
            output.path("clean_lines"),
            f"row_id bigint, {LINE_DDL}",
            "order_date",
        )
        self._tally = StoredTable(
            spark, output.path("amount_tally"), _TALLY_DDL, "month_start"
        )
        self.prepared = FeatureTable(spark, output.path("prepared"), key="row_id")

    def apply(self, export: DataFrame, batch_id: int) -> None:
        """Process a batch of raw lines idempotently. Replaying a batch completes any unfinished updates."""
        if is_batch_applied(self.prepared.notes, batch_id):
            return
        new_lines = checkpoint(clean_lines(export, self._rules))
        new_counts = new_lines.groupBy(
            F.trunc("order_date", "month").alias("month_start"), "amount"
        ).count()
        updates = {}
        if not is_batch_applied(self._lines.notes, batch_id):
            updates["lines"] = partial(self._lines.append, new_lines, batch_id=batch_id)
        if not is_batch_applied(self._tally.notes, batch_id):
            updates["tally"] = partial(
                self._tally.accumulate,
                new_counts,
                ["month_start", "amount"],
                batch_id=batch_id,
            )
        run_concurrently(export.sparkSession, updates)

        fences = exact_fences(
            self._tally.read(), multiplier=self._rules.fence_multiplier, weight="count"
        )
        if months := self._changed_months(new_counts, fences):
            inliers = remove_outliers(self._lines.read(months), fences)
            self.prepared.replace_months(
                months, inliers, batch_id=batch_id, fences=asdict(fences)
            )

    def _changed_months(self, new_counts: DataFrame, fences: Fences) -> set[str]:
        amount = F.col("amount")
        previous_fences = Fences(**self.prepared.notes.get("fences", {}))
        reclassified = self._tally.read().filter(
            fences.exclude(amount) != previous_fences.exclude(amount)
        )
        return self._tally.months_of(
            reclassified.unionByName(remove_outliers(new_counts, fences))
        )


def prepare_sales(
    export: DataFrame, output: StreamOutput, rules: CleaningRules = DEFAULT_RULES
) -> RunningJob:
    """Update the stored prepared table after each batch of raw lines."""
    preparation = IncrementalPreparation(export.sparkSession, output, rules)
    return output.for_each_batch(export, preparation.apply, preparation.prepared.read)
