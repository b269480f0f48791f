"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in native Spark SQL.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) replaces a group's estimate with the mean and covariance
of its nearest rows. Several initial estimates run two C-steps each. The one with the lowest determinant is iterated to
convergence and then reweighted. Every covariance is regularized with a fixed diagonal (Boudt et al., 2020), so it stays
invertible with constant features or heavily duplicated rows.

Each step is one aggregation over all rows, with partial aggregation before the shuffle, so groups can be of any size.
A model is a row with the mean ``m_i`` and the Cholesky factor ``l_i_j`` of the covariance; points have columns ``x_i``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, lit, xxhash64

from stayflow.operators.joins import lookup
from stayflow.operators.ranking import top_k_per_group
from stayflow.scratch import materialize

# Rows are ranked by squared distance in log-scale bins about 3% wide; the subset's boundary bin gets a partial weight.
_BINS_PER_LOG_UNIT = 32
_TRIAL_STEPS = 2
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_QUARTILE = 0.6745
_MODELS_PER_FILE = 100_000


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for rows with ``stratum`` (the group key), ``row_id`` and features ``x_0``, ``x_1``, etc.

    Attributes:
        least_spreads: Minimum standard deviation per feature. Its square is added to every covariance diagonal.
        support: Fraction of a group's rows whose covariance determinant is minimised; at least 0.5.
        tolerance: Convergence threshold for the decrease in log determinant.
        random_starts: Number of initial estimates from small pseudo-random samples, besides the median-based one.
    """

    least_spreads: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.01
    random_starts: int = 12

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one model per stratum, including its ``log_det``."""
        median_models = materialize(self._median_start(points))
        n_files = median_models.count() // _MODELS_PER_FILE + 1

        def materialize_models(models: DataFrame) -> DataFrame:
            return materialize(models.repartition(n_files))

        models = median_models.unionByName(self._random_starts(points))
        for _ in range(_TRIAL_STEPS):
            models = self._concentrate(points, materialize_models(models))
        models = materialize_models(
            _best(models, "struct(log_det, start)").withColumn("moving", lit(True))
        )
        while not (unconverged := models.where("moving")).isEmpty():
            updated = self._concentrate(points, unconverged).withColumn(
                "moving", lit(True)
            )
            # The loop terminates: an update must improve log_det by the tolerance, and log_det is bounded below.
            candidates = updated.unionByName(models.withColumn("moving", lit(False)))
            models = materialize_models(
                _best(candidates, f"log_det + IF(moving, {self.tolerance}D, 0)")
            )

        scored = self.with_distance(points, models)
        inliers = scored.where(
            col("squared_distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        )
        return materialize_models(
            self._estimate(
                inliers.groupBy("stratum").agg(*self._sums()),
                ["stratum"],
                _REWEIGHTING_QUANTILE,
            )
        )

    def with_distance(
        self, points: DataFrame, models: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join points to the models of their stratum, and add the squared Mahalanobis distance."""
        whitened = []
        for i in self._axes:
            substitution_terms = "".join(f" - l_{i}_{j} * z_{j}" for j in range(i))
            whitened.append(f"(x_{i} - m_{i}{substitution_terms}) / l_{i}_{i} AS z_{i}")
        squared_distance = " + ".join(f"z_{i} * z_{i}" for i in self._axes)
        joined = lookup(points, models, ["stratum"], how, spread_by=["row_id"])
        return joined.selectExpr(
            "*", *whitened, f"{squared_distance} AS squared_distance"
        )

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    @property
    def _moments(self) -> dict[str, str]:
        """SQL expressions, keyed by output column, whose sums give the row count, mean and covariance."""
        products = {
            f"s_{i}_{j}": f"x_{i} * x_{j}"
            for j, i in combinations_with_replacement(self._axes, 2)
        }
        return {"n": "1D", **{f"s_{i}": f"x_{i}" for i in self._axes}, **products}

    def _sums(self) -> list:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _median_start(self, points: DataFrame) -> DataFrame:
        """Build initial models from the medians, scaled by the nearer quartile to be robust to one-sided outliers."""
        quartiles = [
            expr(f"percentile_approx(x_{i}, array(0.25, 0.5, 0.75), 200) AS q_{i}")
            for i in self._axes
        ]
        diagonal = [
            f"pow(least(q_{i}[2] - m_{i}, m_{i} - q_{i}[0]) / {_NORMAL_QUARTILE}, 2) * {int(i == j)} AS c_{i}_{j}"
            for j, i in combinations_with_replacement(self._axes, 2)
        ]
        medians = [f"q_{i}[1] AS m_{i}" for i in self._axes]
        estimates = (
            points.groupBy("stratum")
            .agg(*quartiles)
            .selectExpr("stratum", "-1 AS start", *medians, *diagonal)
        )
        return self._factorize(estimates, ["stratum", "start"])

    def _random_starts(self, points: DataFrame) -> DataFrame:
        """Build initial models from minimal samples (feature count + 1 rows), so some are likely outlier-free."""
        n_samples = self.random_starts * (len(self._axes) + 1)
        sampled = top_k_per_group(points, ["stratum"], [xxhash64("row_id")], n_samples)
        subsets = sampled.groupBy(
            "stratum", (col("rank") % self.random_starts).alias("start")
        )
        return self._estimate(subsets.agg(*self._sums()), ["stratum", "start"], share=1)

    def _concentrate(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on the ``support`` fraction of rows nearest to it."""
        key = ["stratum", "start"]
        distance_bin = expr(
            f"floor(ln(squared_distance + 1e-3) * {_BINS_PER_LOG_UNIT}) AS ring"
        )
        bin_sums = (
            self.with_distance(points, models)
            .groupBy(*key, distance_bin)
            .agg(*self._sums())
        )
        model_window = Window.partitionBy(*key)
        excess_rows = F.sum("n").over(model_window.orderBy("ring")) - ceil(
            F.sum("n").over(model_window) * self.support
        )
        weighted = bin_sums.withColumn(
            "weight", least(1 - excess_rows / col("n"), lit(1.0))
        ).where("weight > 0")
        sums = weighted.groupBy(*key).agg(
            *(expr(f"sum(weight * {name}) AS {name}") for name in self._moments)
        )
        return self._estimate(sums, key, self.support)

    def _estimate(self, sums: DataFrame, key: Sequence[str], share: float) -> DataFrame:
        """Build models from the moments of the nearest ``share`` of rows, with a Gaussian consistency correction."""
        dof = len(self._axes)
        correction = (
            1
            if share == 1
            else share / chi_square_cdf(chi_square_quantile(share, dof), dof + 2)
        )
        covariance = [
            f"{correction}D * (s_{i}_{j} / n - m_{i} * m_{j}) AS c_{i}_{j}"
            for j, i in combinations_with_replacement(self._axes, 2)
        ]
        return self._factorize(
            sums.selectExpr(
                *key, *(f"s_{i} / n AS m_{i}" for i in self._axes), *covariance
            ),
            key,
        )

    def _factorize(self, estimates: DataFrame, key: Sequence[str]) -> DataFrame:
        """Regularize the covariance ``c_i_j`` with the fixed diagonal and replace it with its Cholesky factor."""
        cholesky_exprs = []
        for j, i in combinations_with_replacement(self._axes, 2):
            residual = f"c_{i}_{j}" + "".join(
                f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({residual} + {self.least_spreads[i] ** 2}D)"
                if i == j
                else f"({residual}) / l_{j}_{j}"
            )
            cholesky_exprs.append(f"{entry} AS l_{i}_{j}")
        log_det = " + ".join(f"2 * ln(l_{i}_{i})" for i in self._axes)
        return estimates.selectExpr(
            *key,
            *(f"m_{i}" for i in self._axes),
            *cholesky_exprs,
            f"{log_det} AS log_det",
        )


def _best(models: DataFrame, loss: str) -> DataFrame:
    fields = ", ".join(name for name in models.columns if name != "stratum")
    best = models.groupBy("stratum").agg(
        expr(f"min_by(struct({fields}), {loss}) AS best")
    )
    return best.select("stratum", "best.*")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    total = 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        total += term
        if k > half_value and term < 1e-18:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
