"""Outlier detection using Tukey fences at a multiple of the interquartile range (IQR)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.quantiles import RANK_ERROR, approx_quantiles, exact_quantiles

QUARTILES = (0.25, 0.75)
FENCE_MULTIPLIER = 3.0


@dataclass(frozen=True)
class Fences:
    """Quartiles and their outlier bounds. For empty input, all fields are None and nothing is excluded."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, multiplier: float = FENCE_MULTIPLIER
    ) -> "Fences":
        """Create fences ``multiplier`` IQRs below ``q1`` and above ``q3``."""
        if q1 is None or q3 is None:
            return cls()
        margin = multiplier * (q3 - q1)
        return cls(q1, q3, q1 - margin, q3 + margin)

    def exclude(self, value: Column) -> Column:
        """Return whether a value lies strictly outside the fences."""
        if self.q1 is None:
            return F.lit(False)
        return ~value.between(self.lower_fence, self.upper_fence)

    def columns(self, *names: str) -> list[Column]:
        """Return the named fields as literal columns."""
        return [F.lit(getattr(self, name)).cast("double").alias(name) for name in names]


def exact_fences(
    df: DataFrame,
    column: str = "amount",
    multiplier: float = FENCE_MULTIPLIER,
    weight: str | None = None,
) -> Fences:
    """Compute fences from exact, interpolated quartiles. ``weight`` names an optional frequency weight column."""
    return Fences.around(*exact_quantiles(df, column, QUARTILES, weight), multiplier)


def approx_fences(
    df: DataFrame,
    column: str = "amount",
    multiplier: float = FENCE_MULTIPLIER,
    rank_error: float = RANK_ERROR,
) -> Fences:
    """Compute fences from approximate quartiles in a single scan."""
    return Fences.around(
        *approx_quantiles(df, column, QUARTILES, rank_error), multiplier
    )


def remove_outliers(df: DataFrame, fences: Fences, column: str = "amount") -> DataFrame:
    """Keep the rows within the fences, inclusive."""
    return df.filter(~fences.exclude(F.col(column)))


def fence_report(
    df: DataFrame, fences: Fences, column: str = "amount", weight: str | None = None
) -> DataFrame:
    """Return a single-row summary of the fences and the count and total value of the outliers."""
    row_weight = F.col(weight) if weight else F.lit(1)
    outlier_weight = F.when(fences.exclude(F.col(column)), row_weight)
    return df.agg(
        F.zeroifnull(F.sum(row_weight)).alias("orders"),
        *fences.columns("q1", "q3", "lower_fence", "upper_fence"),
        F.zeroifnull(F.sum(outlier_weight)).alias("outliers"),
        F.zeroifnull(F.sum(outlier_weight * F.col(column))).alias("outlier_revenue"),
    )
