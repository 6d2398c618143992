"""Streaming jobs over raw order lines. Late data is always included, and every job resumes after a restart."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import cleaning
from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillcast.operators.outliers import Fences, exact_fences
from tillcast.operators.totals import aggregate_totals
from tillcast.sources.files import Journal
from tillcast.streaming.sinks import RunningJob, StreamOutput


def clean_lines(
    export: DataFrame, output: StreamOutput, rules: CleaningRules = DEFAULT_RULES
) -> RunningJob:
    """Append valid lines to ``clean_lines``, and invalid lines to ``quarantine`` with the first rule they fail."""
    clean_job = output.append(cleaning.clean_lines(export, rules), "clean_lines")
    quarantine_job = output.append(
        cleaning.quarantine(export, rules.first_failure()), "quarantine"
    )
    return RunningJob([*clean_job.queries, *quarantine_job.queries], clean_job.read)


def daily_revenue(
    export: DataFrame, output: StreamOutput, rules: CleaningRules = DEFAULT_RULES
) -> RunningJob:
    """Upsert revenue, order count and average order value per date and segment."""
    keys = ["order_date", "segment"]
    totals = aggregate_totals(cleaning.clean_lines(export, rules), keys)
    metrics = totals.selectExpr(
        *keys, "revenue", "orders", "revenue / orders AS avg_order_value"
    )
    return output.upsert(metrics, "daily_revenue", keys, "order_date")


def feed_quality(
    export: DataFrame, output: StreamOutput, rules: CleaningRules = DEFAULT_RULES
) -> RunningJob:
    """Track the number of rows each cleaning rule drops per arrival date."""
    return output.upsert(
        cleaning.arrival_funnel(export, rules),
        "feed_quality",
        ["received_date"],
        "received_date",
    )


def flag_outliers(
    export: DataFrame,
    history: DataFrame,
    output: StreamOutput,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningJob:
    """Append the clean lines whose amount is outside the outlier fences computed from ``history``.

    The fences are computed on the first run and persisted, so restarts use the same thresholds.
    """
    fence_journal = Journal(export.sparkSession, output.path("_fences"))
    if fence_journal.latest() is None:
        fence_journal.append(
            asdict(exact_fences(history, multiplier=rules.fence_multiplier))
        )
    fences = Fences(**fence_journal.latest())
    outliers = (
        cleaning.clean_lines(export, rules)
        .filter(fences.exclude(F.col("amount")))
        .select(
            "row_id",
            "order_date",
            "category",
            "amount",
            *fences.columns("lower_fence", "upper_fence")
        )
    )
    return output.append(outliers, "outlier_lines")
