"""Row-level cleaning of the raw export. All functions support both batch and streaming DataFrames."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LABEL_COLUMNS
from tillcast.functions.labels import NORMALIZERS
from tillcast.functions.parsing import parse_number, parse_order_date
from tillcast.operators.outliers import FENCE_MULTIPLIER

ROW_CHECKS = ("status", "date", "amount")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing and validating raw order lines.

    The status pattern is unanchored, so by default ``Unshipped`` also matches.
    With ``approximate_fences``, batch preparation estimates the quartiles in a single scan.
    """

    status_pattern: str = "(?i)shipped|delivered"
    fallback_date_formats: tuple[str, ...] = ()
    fence_multiplier: float = FENCE_MULTIPLIER
    approximate_fences: bool = False

    def order_date(self) -> Column:
        """Parse the raw order date, returning null if it is invalid."""
        return parse_order_date(F.col("order_date"), self.fallback_date_formats)

    def amount(self) -> Column:
        """Parse the raw amount, returning null if it is not numeric."""
        return parse_number(F.col("amount"))

    def failed_test(self, order_date: Column, amount: Column) -> Column:
        """Return the first failed check in ``ROW_CHECKS`` given the parsed date and amount, or null."""
        conditions = {
            "status": F.col("status").rlike(self.status_pattern),
            "date": order_date.isNotNull(),
            # Only positive, finite values have a finite log. A single comparison avoids parsing the text twice.
            "amount": F.log(amount) < math.inf,
        }
        return F.coalesce(
            *(F.when(conditions[check], None).otherwise(check) for check in ROW_CHECKS)
        )

    def first_failure(self) -> Column:
        """Return the first check in ``ROW_CHECKS`` that a raw row fails, or null if all pass."""
        return self.failed_test(self.order_date(), self.amount())


DEFAULT_RULES = CleaningRules()


def validate_rows(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the date and amount, and add a ``failure`` column naming each row's first failed check."""
    parsed_df = raw_df.withColumns(
        {"order_date": rules.order_date(), "amount": rules.amount()}
    )
    return parsed_df.withColumn(
        "failure", rules.failed_test(F.col("order_date"), F.col("amount"))
    )


def parse_valid_lines(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the date and amount, and keep fulfilled rows with a valid date and a positive amount."""
    return validate_rows(raw_df, rules).filter(F.isnull("failure")).drop("failure")


def normalize_labels(lines_df: DataFrame) -> DataFrame:
    """Normalize category, state and segment to their canonical spelling."""
    return lines_df.withColumns(
        {name: normalize(F.col(name)) for name, normalize in NORMALIZERS.items()}
    )


def clean_lines(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return typed, fulfilled order lines with normalized labels. Duplicates and outliers are retained."""
    return normalize_labels(parse_valid_lines(raw_df, rules))


def quarantine(raw_df: DataFrame, reason: Column) -> DataFrame:
    """Return the rows with a non-null rejection ``reason``, along with the raw values that were validated."""
    validated_df = raw_df.select(
        "row_id", reason.alias("reason"), "order_date", "status", "amount"
    )
    return validated_df.filter(F.col("reason").isNotNull())


def arrival_funnel(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows loaded, rejected by each check, and kept for each arrival date."""
    reason = F.col("reason")
    validated_df = raw_df.withColumns(
        {"received_date": F.to_date("received_at"), "reason": rules.first_failure()}
    )
    return validated_df.groupBy("received_date").agg(
        F.count("*").alias("loaded"),
        *(F.count_if(reason == check).alias(f"bad_{check}") for check in ROW_CHECKS),
        F.count_if(reason.isNull()).alias("kept"),
    )


def count_label_spellings(raw_df: DataFrame) -> DataFrame:
    """Return the row count and normalized label for each raw value of the three label columns."""
    spellings_df = (
        raw_df.unpivot([], list(LABEL_COLUMNS), "dimension", "raw_value")
        .groupBy("dimension", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    dimension = F.col("dimension")
    raw_value = F.col("raw_value")
    label = F.coalesce(
        *(
            F.when(dimension == name, normalize(raw_value))
            for name, normalize in NORMALIZERS.items()
        )
    )
    return spellings_df.select(dimension, raw_value, label.alias("label"), "row_count")
