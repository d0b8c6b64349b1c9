"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

A group's estimate is the mean and covariance of the half of its points whose covariance has the smallest
determinant. It is computed with the concentration steps of Rousseeuw and Van Driessen (1999), initialised at the
median. As in the regularised form of Boudt et al. (2020), a fixed diagonal is added so that the matrix stays
invertible when a coordinate is constant within a group.

Each step needs the nearest half of every group but avoids sorting the points. Tasks pre-aggregate moments into
narrow distance bins, so only a few hundred bins per group are shuffled. The boundary bin is partially weighted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, least, lit, log, median

from tickerpulse.llm.skew import broadcast_or_salted_join
from tickerpulse.workspace import materialize

_SHELLS_PER_E_FOLD = 16
_INNERMOST_SHELL = 1e-6


@dataclass(frozen=True)
class CovarianceEstimates:
    """Fitted estimates. `table` holds each `group`'s size (`points`), `centre` and covariance Cholesky `factor` rows."""

    table: DataFrame
    groups: int
    dimensions: int

    def with_squared_distance(self, points: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance of each `vector` from its `group`, or null for an unknown group."""
        whitened = []
        for i in range(self.dimensions):
            factor_row = col("factor")[i]
            explained = sum(
                factor_row[j] * component for j, component in enumerate(whitened)
            )
            whitened.append(
                (col("vector")[i] - col("centre")[i] - explained) / factor_row[i]
            )
        joined = broadcast_or_salted_join(
            points, self.table, "group", ["key"], self.groups
        )
        return joined.withColumn(
            "squared_distance", sum(F.pow(value, 2) for value in whitened)
        )


def fit(
    points: DataFrame,
    min_stddevs: Sequence[float],
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> CovarianceEstimates:
    """Fit MCD estimates on all rows of a materialized DataFrame with `key`, `group` and `vector` columns.

    `min_stddevs` holds the standard deviation added to each coordinate for regularisation. Iteration stops once
    no group's log-determinant decreases by more than `tolerance`.
    """
    initial_df = materialize(_approx_medians(points, min_stddevs))
    estimates = CovarianceEstimates(initial_df, initial_df.count(), len(min_stddevs))
    for _ in range(max_steps):
        updated_df = materialize(
            _concentration_step(estimates.with_squared_distance(points), min_stddevs)
        )
        estimates = CovarianceEstimates(
            updated_df.drop("gain"), estimates.groups, estimates.dimensions
        )
        if not updated_df.filter(col("gain") > tolerance).count():
            break
    return estimates


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return math.fsum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def _approx_medians(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Approximate medians on a grid, so the aggregation state is one count per grid value regardless of group size."""
    grid_steps = [stddev / 4 for stddev in min_stddevs]
    centre = [
        median(F.round(col("vector")[i] / step)) * step
        for i, step in enumerate(grid_steps)
    ]
    return points.groupBy("group").agg(
        count("*").alias("points"),
        array(*centre).alias("centre"),
        array(
            *[lit([0.0] * i + [float(stddev)]) for i, stddev in enumerate(min_stddevs)]
        ).alias("factor"),
        lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    distances_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Re-estimate each group from its nearest half. `gain` is the decrease in log-determinant."""
    axes = range(len(min_stddevs))
    # Consistency correction: the nearest half of a normal sample has this fraction of the full variance.
    variance_ratio = 2 * _chi_square_cdf(
        chi_square_quantile(0.5, len(axes)), len(axes) + 2
    )
    stats_df = _moments_of_nearest_half(distances_df, axes)
    for i in axes:
        for j in range(i + 1):
            covariance = f"(product{i}_{j} - mean{i} * mean{j}) / {variance_ratio}D"
            residual = " - ".join(
                [covariance, *[f"factor{i}_{k} * factor{j}_{k}" for k in range(j)]]
            )
            entry = (
                f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
                if i == j
                else f"({residual}) / factor{j}_{j}"
            )
            stats_df = stats_df.withColumn(f"factor{i}_{j}", F.expr(entry))
    log_determinant = 2 * sum(log(f"factor{i}_{i}") for i in axes)
    return stats_df.select(
        "group",
        "points",
        array(*[f"mean{i}" for i in axes]).alias("centre"),
        array(*[array(*[f"factor{i}_{j}" for j in range(i + 1)]) for i in axes]).alias(
            "factor"
        ),
        (col("log_determinant") - log_determinant).alias("gain"),
        log_determinant.alias("log_determinant"),
    )


def _moments_of_nearest_half(distances_df: DataFrame, axes: range) -> DataFrame:
    moments = {f"mean{i}": f"vector[{i}]" for i in axes}
    moments |= {
        f"product{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i in axes
        for j in range(i + 1)
    }
    group_cols = ["group", "points", "log_determinant"]
    distance_bin = floor(
        _SHELLS_PER_E_FOLD * log(col("squared_distance") + _INNERMOST_SHELL)
    )
    bins = distances_df.groupBy(*group_cols, distance_bin.alias("shell")).agg(
        count("*").alias("inside"),
        *[F.expr(f"avg({expr}) AS {name}") for name, expr in moments.items()],
    )
    support_size = floor((col("points") + len(axes) + 1) / 2)
    preceding_count = F.sum("inside").over(
        Window.partitionBy("group").orderBy("shell")
    ) - col("inside")
    support_bins = bins.withColumn(
        "taken", least("inside", support_size - preceding_count)
    ).filter("taken > 0")
    return support_bins.groupBy(*group_cols).agg(
        *[F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments]
    )
