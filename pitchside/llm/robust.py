"""Fit minimum covariance determinant (MCD) estimates for any number of cohorts at once, without sampling.

The estimate is the mean and covariance of the `support` fraction of a cohort with the smallest covariance determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the rows closest to the current estimate,
then refit. A variance floor keeps the covariance nonsingular when a feature is mostly constant (Boudt et al., 2020).

Each step is a single aggregation. Rows are pre-aggregated into narrow distance bins ("rings"), so a task receives only
a few hundred partial sums per cohort, regardless of its size. The lowest-distance bins form the support.
"""

from functools import partial, reduce
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.joins import lookup_join

_ESTIMATE = "cohort bigint, start string, centre array<double>, whitening array<double>, log_det double, gain double"
_BINS_PER_LOG_UNIT = 64
# Convergence tolerance: stop once a step reduces the determinant by less than this fraction.
_MIN_GAIN = 0.002
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, n_dims: int) -> float:
    """Evaluate the chi-square CDF with `n_dims` degrees of freedom at `value`, which must be positive."""
    shape, half = n_dims / 2, value / 2
    return sum(
        exp((shape + n) * log(half) - half - lgamma(shape + n + 1))
        for n in range(int(value) + 100)
    )


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * n_dims
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, n_dims) < probability else (low, mid)
        )
    return high


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of array `x` from `centre`, using the lower-triangular `whitening`."""
    whitened = [
        " + ".join(
            f"whitening[{row * n_dims + i}] * (x[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        for row in range(n_dims)
    ]
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _initial_estimates(vectors: DataFrame, floors: tuple[float, ...]) -> DataFrame:
    """Build two initial estimates per cohort: median with interquartile range, and mean with standard deviation."""
    axes = range(len(floors))
    # Rounding bounds the number of distinct values that the exact percentile has to count.
    quartiles = [
        F.expr(f"percentile(rint(x[{i}] * 500) / 500, array(0.25, 0.5, 0.75)) AS q{i}")
        for i in axes
    ]
    means = [F.expr(f"avg(x[{i}]) AS mean{i}") for i in axes]
    stddevs = [F.expr(f"stddev_pop(x[{i}]) AS deviation{i}") for i in axes]

    def build_estimate_sql(name: str, centre_template: str, scale_template: str) -> str:
        diagonal = [
            f"1 / hypot({scale_template.format(i)}, {floors[i]}D)" for i in axes
        ]
        whitening = ", ".join(
            diagonal[row] if row == i else "0D" for row in axes for i in axes
        )
        centres = ", ".join(centre_template.format(i) for i in axes)
        return f"('{name}' AS start, array({centres}) AS centre, array({whitening}) AS whitening)"

    robust = build_estimate_sql(
        "median", "q{0}[1]", f"(q{{0}}[2] - q{{0}}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D"
    )
    classical = build_estimate_sql("mean", "mean{0}", "deviation{0}")
    cohort_stats = vectors.groupBy("cohort").agg(*quartiles, *means, *stddevs)
    return cohort_stats.selectExpr(
        "cohort", f"inline(array({robust}, {classical}))", "double('inf') AS log_det"
    )


def _estimate_from_bins(
    rings: pd.DataFrame, floors: tuple[float, ...], support: float, consistency: float
) -> pd.DataFrame:
    """Fit an estimate on a cohort's lowest-distance bins. The bin at the support boundary gets a fractional weight."""
    rings = rings.sort_values("ring")
    n_dims = len(floors)
    counts = rings["n"].to_numpy()
    support_size = support * counts.sum()
    weights = np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)
    centre = weights @ np.stack(rings["sums"]) / support_size
    second_moments = np.zeros((n_dims, n_dims))
    second_moments[np.triu_indices(n_dims)] = (
        weights @ np.stack(rings["products"]) / support_size
    )
    covariance = (
        second_moments + np.triu(second_moments, 1).T - np.outer(centre, centre)
    )
    cholesky_factor = np.linalg.cholesky(
        consistency * covariance + np.diag(np.square(floors))
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    prev = rings.iloc[0]
    whitening = np.linalg.inv(cholesky_factor).ravel()
    return pd.DataFrame(
        [
            (
                prev["cohort"],
                prev["start"],
                centre,
                whitening,
                log_det,
                prev["log_det"] - log_det,
            )
        ]
    )


def fit_mcd(
    vectors: DataFrame, floors: tuple[float, ...], support: float = 0.75
) -> DataFrame:
    """Fit `centre` and `whitening` per `cohort` from the finite-valued arrays `x`, for use with `squared_distance`.

    `floors` gives the minimum standard deviation of each feature. Each cohort is iterated to convergence from two
    initial estimates, and the result with the lower determinant is returned. `vectors` is scanned once per step, so
    materialize it first.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError(
            "The support is at least half and less than all, and the floors are positive."
        )
    n_dims = len(floors)
    axes = range(n_dims)
    # Correct for the trimmed tails so that the covariance estimate is consistent for normally distributed data.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    refit = partial(
        _estimate_from_bins, floors=floors, support=support, consistency=consistency
    )
    distance_bin = F.floor(
        F.log1p(squared_distance(n_dims)) * _BINS_PER_LOG_UNIT
    ).alias("ring")
    sums = F.array(*[F.expr(f"sum(x[{i}])") for i in axes]).alias("sums")
    products = F.array(
        *[
            F.expr(f"sum(x[{i}] * x[{j}])")
            for i, j in combinations_with_replacement(axes, 2)
        ]
    )

    active = materialize(_initial_estimates(vectors, floors))
    converged = []
    while True:
        bins = lookup_join(vectors, active, ["cohort"]).groupBy(
            "cohort", "start", "log_det", distance_bin
        )
        bins = bins.agg(F.count("*").alias("n"), sums, products.alias("products"))
        estimates = materialize(
            bins.groupBy("cohort", "start").applyInPandas(
                lambda pdf: refit(pdf), _ESTIMATE
            )
        )
        converged.append(estimates.where(f"gain < {_MIN_GAIN}"))
        active = estimates.where(f"gain >= {_MIN_GAIN}")
        if active.isEmpty():
            break
    best = F.expr(
        "min_by(struct(centre, whitening), struct(round(log_det, 9), start)) AS best"
    )
    return materialize(
        reduce(DataFrame.union, converged)
        .groupBy("cohort")
        .agg(best)
        .select("cohort", "best.*")
    )
