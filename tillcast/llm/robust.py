"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

The MCD of a group is the mean and covariance of the fixed-size subset of its points whose covariance has
the smallest determinant, which makes it robust to outliers. It is computed with concentration steps
(C-steps; Rousseeuw and Van Driessen, 1999): select the points closest to the current estimate and refit
on them. Each step lowers the determinant. Two deterministic initializations run in parallel, and the
result with the lower determinant is selected.

Each step scans the points once without sorting them. Points are aggregated into narrow distance buckets
(shells), and the innermost shells are selected, with a fractional weight on the last one. This reduces a
group of any size to a few hundred rows before the shuffle and gives tied points equal weight.

Vectors are stored as arrays, and matrices as flat arrays in row-major order.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import make_struct
from tillcast.functions.numeric import clip, sum_columns
from tillcast.operators.movement import join_skewed_lookup
from tillcast.sources.scratch import checkpoint

INIT_METHODS = ("medians", "mean")

# Squared distances within a shell differ by less than 7%. Out-of-range values are clipped to the first or last shell.
SHELLS_PER_LOG = 16
SHELL_RANGE = (1e-6, 1e6)

# The initial quartiles are computed on a grid with this many steps per minimum standard deviation.
GRID_STEPS = 4

# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF with ``dof`` degrees of freedom at ``value``, which must be positive."""
    shape, half_value = dof / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    for n in count(1):
        term *= half_value / (shape + n)
        if total + term == total:
            return total
        total += term


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of `chi_square_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class McdEstimator:
    """Per-group minimum covariance determinant estimator.

    ``least_spreads`` holds a minimum standard deviation for each coordinate, whose square is added to its
    variance. This regularization keeps the covariance invertible when a coordinate is constant or most
    points are duplicates. ``support`` is the fraction of a group's points used for the estimate. A run has
    converged when a step lowers its log-determinant by less than ``tolerance``.
    """

    least_spreads: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01

    @property
    def width(self) -> int:
        """The number of coordinates."""
        return len(self.least_spreads)

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit an estimate to the vectors ``x`` of each non-null ``group``. The input should be cheap to rescan.

        Returns ``group``, the ``log_det`` of its covariance, its number of ``points``, its ``center``, and
        the inverse covariance as ``precision``.
        """
        estimates = checkpoint(self._starts(points))
        points = points.select(
            "group", "x", F.explode(F.lit(list(INIT_METHODS))).alias("start")
        )
        # The loop terminates because regularization puts a lower bound on every determinant.
        while num_unconverged := estimates.filter("moving").count():
            joined = join_skewed_lookup(
                points,
                estimates.filter("moving"),
                ["group", "start"],
                "points",
                num_unconverged,
            ).filter("moving")
            estimates = checkpoint(
                estimates.filter(~F.col("moving")).unionByName(
                    self._concentrate(joined)
                )
            )
        best = F.min(F.struct("log_det", "start", "points", "center", "precision"))
        return (
            estimates.groupBy("group")
            .agg(best.alias("best"))
            .select("group", "best.*")
            .drop("start")
        )

    @cached_property
    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
        deltas = [f"(x[{n}] - center[{n}])" for n in range(self.width)]
        terms = (
            f"{1 + (i != j)} * precision[{i * self.width + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self._pairs
        )
        return F.greatest(sum_columns(map(F.expr, terms)), F.lit(0.0))

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.width), 2))

    @cached_property
    def _moments(self) -> Column:
        """An aggregate expression for the count, the per-coordinate sums, and the sum of products for each of `_pairs`."""
        terms = [
            "1D",
            *(f"x[{n}]" for n in range(self.width)),
            *(f"x[{i}] * x[{j}]" for i, j in self._pairs),
        ]
        return F.array(*(F.sum(F.expr(term)) for term in terms))

    def _quartiles(self, points: DataFrame) -> DataFrame:
        """Approximate each group's per-coordinate ``quartiles`` from a histogram with bins narrower than ``least_spreads``."""
        bin_width = F.lit([min_std / GRID_STEPS for min_std in self.least_spreads])[
            F.col("coordinate")
        ]
        return (
            points.select("group", F.posexplode("x").alias("coordinate", "value"))
            .groupBy(
                "group",
                "coordinate",
                (F.rint(F.col("value") / bin_width) * bin_width).alias("value"),
            )
            .count()
            .groupBy("group", "coordinate")
            .agg(
                F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias(
                    "quartiles"
                )
            )
            .groupBy("group")
            .agg(
                F.sort_array(F.collect_list(F.struct("coordinate", "quartiles")))[
                    "quartiles"
                ].alias("quartiles")
            )
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: one from medians and IQRs, and one from the empirical mean and covariance."""
        group_stats = (
            points.groupBy("group")
            .agg(self._moments.alias("moments"))
            .join(self._quartiles(points), "group")
        )
        robust_std = F.transform("quartiles", lambda q: (q[2] - q[0]) / NORMAL_IQR)
        median_init = make_struct(
            start=F.lit("medians"),
            center=F.transform("quartiles", lambda q: q[1]),
            covariance=self._matrix(
                lambda i, j: robust_std[i] ** 2 if i == j else F.lit(0.0)
            ),
        )
        mean_init = make_struct(start=F.lit("mean"), **self._from_moments(1.0))
        estimates = group_stats.select(
            "group",
            F.col("moments")[0].alias("points"),
            F.inline(F.array(median_init, mean_init)),
        )
        return self._invert(estimates).withColumns(
            {"log_det": F.lit(math.inf), "moving": F.lit(True)}
        )

    def _concentrate(self, points_with_estimates: DataFrame) -> DataFrame:
        """Run one C-step on points joined with their current estimate."""
        keys = ["group", "start", "points", "before"]
        shell = F.floor(
            F.log(clip(self.squared_distance, *map(F.lit, SHELL_RANGE)))
            * SHELLS_PER_LOG
        )
        shells = (
            points_with_estimates.withColumnRenamed("log_det", "before")
            .groupBy(*keys, shell.alias("shell"))
            .agg(self._moments.alias("moments"))
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments")))[
                    "moments"
                ].alias("shells")
            )
        )
        estimates = shells.select(
            *keys, self._inner_moments.alias("moments")
        ).withColumns(self._inner_estimate)
        improved = F.col("log_det") < F.col("before") - self.tolerance
        return (
            self._invert(estimates)
            .withColumn("moving", improved)
            .drop("moments", "before")
        )

    @cached_property
    def _inner_moments(self) -> Column:
        """The summed moments of the innermost ``shells``, covering the ``support`` fraction of the ``points``."""

        def add_shell(acc: Column, shell: Column) -> Column:
            weight = clip(
                (F.col("points") * self.support - acc[0]) / shell[0],
                F.lit(0.0),
                F.lit(1.0),
            )
            return F.zip_with(acc, shell, lambda total, moment: total + weight * moment)

        return F.aggregate(
            "shells",
            F.array_repeat(F.lit(0.0), 1 + self.width + len(self._pairs)),
            add_shell,
        )

    @cached_property
    def _inner_estimate(self) -> dict[str, Column]:
        """The mean and covariance of the support points, with the consistency correction for a normal distribution."""
        squared_radius = chi_square_quantile(self.support, self.width)
        return self._from_moments(
            self.support / chi_square_cdf(squared_radius, self.width + 2)
        )

    def _from_moments(self, correction_factor: float) -> dict[str, Column]:
        def mean_sql(term_index: int) -> str:
            return f"(moments[{1 + term_index}] / moments[0])"

        def covariance(i: int, j: int) -> Column:
            product_index = self.width + self._pairs.index((min(i, j), max(i, j)))
            return (
                F.expr(f"{mean_sql(product_index)} - {mean_sql(i)} * {mean_sql(j)}")
                * correction_factor
            )

        center = F.array(*(F.expr(mean_sql(n)) for n in range(self.width)))
        return {"center": center, "covariance": self._matrix(covariance)}

    def _matrix(self, entry_fn: Callable[[int, int], Column]) -> Column:
        """Build a covariance matrix, regularized by adding the squared ``least_spreads`` to its diagonal."""
        indices = [(i, j) for i in range(self.width) for j in range(self.width)]
        return F.array(
            *(
                (
                    entry_fn(i, j) + self.least_spreads[i] ** 2
                    if i == j
                    else entry_fn(i, j)
                )
                for i, j in indices
            )
        )

    def _invert(self, estimates: DataFrame) -> DataFrame:
        return estimates.select("*", F.inline(F.array(self._inverse))).drop(
            "covariance"
        )

    @cached_property
    def _inverse(self) -> Column:
        """The ``precision`` and ``log_det`` of ``covariance``, computed by in-place Gauss-Jordan elimination."""
        width = self.width

        def eliminate(state: Column, k: Column) -> Column:
            matrix = state["precision"]
            pivot = matrix[k * width + k]

            def update_entry(value: Column, index: Column) -> Column:
                i, j = (index / width).cast("int"), index % width
                pivot_row_value = (
                    F.when(j == k, 1.0).otherwise(matrix[k * width + j]) / pivot
                )
                other_row_value = (
                    F.when(j == k, 0.0).otherwise(value)
                    - matrix[i * width + k] * pivot_row_value
                )
                return F.when(i == k, pivot_row_value).otherwise(other_row_value)

            return make_struct(
                precision=F.transform(matrix, update_entry),
                log_det=state["log_det"] + F.log(pivot),
            )

        initial_state = make_struct(precision=F.col("covariance"), log_det=F.lit(0.0))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(width - 1)), initial_state, eliminate
        )
