"""Per-group robust Mahalanobis distances using regularized minimum covariance determinant (MCD) estimates.

The estimator follows Boudt et al. (2020): the mean and covariance of a group's most concentrated subset,
with shrinkage toward the identity matrix so small groups and constant features need no special handling.
As in FAST-MCD (Rousseeuw and Van Driessen, 1999), many initializations are tried on a few hundred rows,
and the best is refined by concentration steps (C-steps) over all rows. Each step aggregates moments into
narrow distance bins, so the task that refits a group receives only its bins, regardless of group size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from tallyhouse.llm.tasks import list_array_to_matrix, prepare_workers
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_result, materialize_with

_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_LEVEL = 0.975
_NORMAL_IQR = 1.349
_TRIAL_STEPS = 4

# Maps a group's distance bins and their row counts, in ascending order, to the fraction of each bin to use.
_Selection = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class McdConfig:
    """Configuration for the regularized MCD estimator.

    `support` is the fraction of each group used for the fit. The identity matrix is weighted by
    `regularization` and by a prior of `prior_rows` pseudo-observations. Initialization picks the best
    of `trials` runs on about `trial_rows` distinct rows. Iteration stops when no group's log
    determinant changes by more than `tolerance`, or after `max_steps`.
    """

    support: float = 0.6
    regularization: float = 0.3
    prior_rows: int = 10
    trials: int = 30
    trial_rows: int = 500
    tolerance: float = 0.02
    max_steps: int = 12

    def supporting(self, n_rows: int) -> int:
        """Return the support size for a group of `n_rows` rows, excluding the prior's pseudo-observations."""
        return max(
            math.ceil(self.support * (n_rows + self.prior_rows)) - self.prior_rows, 0
        )

    def estimate(
        self, count: float, mean: np.ndarray, second_moments: np.ndarray, share: float
    ) -> dict[str, np.ndarray]:
        """Estimate the center, whitening matrix and log determinant from the raw moments of `count` rows.

        The consistency correction treats the rows as the central fraction `share` of a normal sample.
        """
        size = mean.shape[-1]
        data_weight = count / (count + self.prior_rows)
        scatter_weight = data_weight * (1 - self.regularization)
        scatter = _consistency_factor(share, size) * (
            second_moments - mean[..., :, None] * mean[..., None, :]
        )
        cholesky = np.linalg.cholesky(
            scatter_weight * scatter + (1 - scatter_weight) * np.eye(size)
        )
        log_det = 2 * np.log(np.linalg.diagonal(cholesky)).sum(axis=-1)
        return {
            "center": data_weight * mean,
            "whitening": np.linalg.inv(cholesky),
            "log_det": log_det,
        }


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    first_term = x**shape * math.exp(-x) / math.gamma(shape + 1)
    return sum(
        accumulate(
            range(1, 100 + int(value)),
            lambda term, k: term * x / (shape + k),
            initial=first_term,
        )
    )


def chi_squared_quantile(share: float, dof: int) -> float:
    """Return the inverse of `chi_squared_cdf` at probability `share`, to within 0.001."""
    return (
        bisect_left(
            range(1_000_000),
            share,
            key=lambda value: chi_squared_cdf(value / 1000, dof),
        )
        / 1000
    )


@dataclass(frozen=True)
class RobustEstimates:
    """Fitted feature `quartiles` per family and MCD estimates per group (`groups`), stored as DataFrames."""

    floors: Sequence[float]
    quartiles: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, floors: Sequence[float], config: McdConfig = McdConfig()
    ) -> RobustEstimates:
        """Fit an estimate for each `group` using all of its rows with non-null `features`.

        Features are first standardized by the median and IQR of the row's `family`, with `floors` as the
        minimum scales. Each group must belong to a single family, and neither key may be null.
        """
        prepare_workers(df.sparkSession)
        size = len(floors)
        valid_df = df.select("family", "group", "features").filter(
            "features IS NOT NULL"
        )
        quartiles_sql = ", ".join(
            f"percentile_approx(features[{i}], array(0.25, 0.5, 0.75), 1000)"
            for i in range(size)
        )
        quartiles = materialize(
            valid_df.groupBy("family").agg(expr(f"array({quartiles_sql}) AS quartiles"))
        )

        def fit_reweighted_mcd() -> DataFrame:
            points = materialize(
                _scale_features(valid_df, quartiles, floors, valid_df).select(
                    "group", "z"
                )
            )
            estimates = materialize(_initial_estimates(points, size, config))
            for _ in range(config.max_steps):
                distances_df = _with_mahalanobis_distance(points, estimates, points)
                refitted_df = _refit(
                    distances_df, size, config, config.support, _select_support(config)
                )
                estimates, metrics = materialize_with(
                    refitted_df, moved="coalesce(max(moved), 0)"
                )
                if metrics["moved"] <= config.tolerance:
                    break
            select_inliers = _select_within_distance(
                chi_squared_quantile(_REWEIGHTING_LEVEL, size)
            )
            return _refit(
                _with_mahalanobis_distance(points, estimates, points),
                size,
                config,
                _REWEIGHTING_LEVEL,
                select_inliers,
            )

        return cls(
            floors, quartiles, materialize_result(df.sparkSession, fit_reweighted_mcd)
        )

    def distances(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Add each row's robust Mahalanobis `distance` from its group's center.

        The distance is null if the features or the group's estimate are missing. See `spread_join` for `keys_like`.
        """
        keys_like = df if keys_like is None else keys_like
        scaled_df = _scale_features(df, self.quartiles, self.floors, keys_like)
        distances_df = _with_mahalanobis_distance(scaled_df, self.groups, keys_like)
        return distances_df.selectExpr(*df.columns, "sqrt(squared) AS distance")


@cache
def _consistency_factor(share: float, size: int) -> float:
    """Return the factor that corrects a covariance estimated from the central fraction `share` of a normal sample."""
    return share / chi_squared_cdf(chi_squared_quantile(share, size), size + 2)


def _select_support(config: McdConfig) -> _Selection:
    return lambda bins, counts: np.clip(
        (config.supporting(counts.sum()) - (np.cumsum(counts) - counts)) / counts, 0, 1
    )


def _select_within_distance(max_squared_distance: float) -> _Selection:
    return lambda bins, counts: (
        bins < _BINS_PER_LOG_UNIT * math.log1p(max_squared_distance)
    ).astype(float)


def _scale_features(
    df: DataFrame, quartiles: DataFrame, floors: Sequence[float], keys_like: DataFrame
) -> DataFrame:
    floor_sql = f"array({', '.join(f'{floor}D' for floor in floors)})[at]"
    scale_sql = f"hypot((cuts[2] - cuts[0]) / {_NORMAL_IQR}, {floor_sql})"
    joined_df = spread_join(df, quartiles, ["family"], keys_like=keys_like)
    z_score_sql = f"transform(quartiles, (cuts, at) -> (features[at] - cuts[1]) / {scale_sql}) AS z"
    return joined_df.selectExpr(*df.columns, z_score_sql)


def _with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Join `points` to their group's estimate and add the squared Mahalanobis distance as `squared`.

    Uses higher-order functions because compiling the unrolled matrix product would cost the JVM hundreds of megabytes.
    """
    whitened_sql = "aggregate(zip_with(weights, offsets, (weight, offset) -> weight * offset), 0D, (a, b) -> a + b)"
    joined_df = spread_join(points, estimates, ["group"], keys_like=keys_like)
    return joined_df.selectExpr(
        "*",
        f"""transform(
            array(zip_with(z, center, (value, middle) -> value - middle)),
            offsets -> aggregate(whitening, 0D, (total, weights) -> total + pow({whitened_sql}, 2))
        )[0] AS squared""",
    )


def _initial_estimates(points: DataFrame, size: int, config: McdConfig) -> DataFrame:
    """Initialize each group from the best trial on a sample of its distinct points.

    Groups with no sampled points fall back to a zero center and the identity matrix.
    """

    def fit_best_trial(sample: pa.Table) -> dict[str, np.ndarray]:
        z = list_array_to_matrix(sample.sort_by("draw")["z"])
        subset_indices = np.random.default_rng(0).integers(
            len(z), size=(config.trials, z.shape[1] + 1)
        )
        support_size = config.supporting(len(z))
        for _ in range(_TRIAL_STEPS):
            subsets = z[subset_indices]
            trials = config.estimate(
                support_size,
                subsets.mean(axis=1),
                subsets.mT @ subsets / subsets.shape[1],
                config.support,
            )
            whitened = (z - trials["center"][:, None]) @ trials["whitening"].mT
            subset_indices = np.argsort(np.vecdot(whitened, whitened), axis=1)[
                :, : max(support_size, 1)
            ]
        return {
            name: values[trials["log_det"].argmin()] for name, values in trials.items()
        } | {"moved": np.float64(0)}

    # Deduplicate first: identical points share a hash, so hash sampling would select all of them or none.
    distinct_df = materialize(points.distinct())
    counts_df = materialize(distinct_df.groupBy("group").count())
    joined_df = spread_join(distinct_df, counts_df, ["group"])
    sampled_df = joined_df.withColumn("draw", xxhash64("z")).filter(
        pmod("draw", "count") < config.trial_rows
    )
    defaults = {
        "center": [0.0] * size,
        "whitening": np.eye(size).tolist(),
        "log_det": 0.0,
        "moved": 0.0,
    }
    initial_df = counts_df.join(
        _estimate_per_group(sampled_df, fit_best_trial), "group", "left"
    )
    return initial_df.select(
        "group",
        *(coalesce(name, lit(value)).alias(name) for name, value in defaults.items()),
    )


def _refit(
    distances_df: DataFrame,
    size: int,
    config: McdConfig,
    share: float,
    select_bins: _Selection,
) -> DataFrame:
    """Refit each group on the bins chosen by `select_bins`. `moved` is the absolute change in log determinant."""
    tril_indices = np.tril_indices(size)

    def refit_group(bins: pa.Table) -> dict[str, np.ndarray]:
        bins = bins.sort_by("ring")
        bin_counts = bins["rows"].to_numpy()
        weights = select_bins(bins["ring"].to_numpy(), bin_counts)
        count = weights @ bin_counts
        second_moments = np.zeros((size, size))
        mean, second_moments[tril_indices] = np.split(
            weights @ list_array_to_matrix(bins["moments"]) / max(count, 1), [size]
        )
        estimate = config.estimate(
            count, mean, second_moments + np.tril(second_moments, -1).T, share
        )
        return estimate | {
            "moved": abs(estimate["log_det"] - bins["log_det"][0].as_py())
        }

    sum_exprs = [f"sum(z{i})" for i in range(size)] + [
        f"sum(z{i} * z{j})" for i, j in zip(*tril_indices)
    ]
    flattened_df = distances_df.selectExpr(
        "group", "squared", "log_det", *(f"z[{i}] AS z{i}" for i in range(size))
    )
    bins_df = flattened_df.groupBy(
        "group", expr(f"floor({_BINS_PER_LOG_UNIT} * log1p(squared)) AS ring")
    ).agg(
        *map(
            expr,
            [
                "count(*) AS rows",
                "max(log_det) AS log_det",
                f"array({', '.join(sum_exprs)}) AS moments",
            ],
        )
    )
    return _estimate_per_group(bins_df, refit_group)


def _estimate_per_group(
    df: DataFrame, estimator: Callable[[pa.Table], dict[str, np.ndarray]]
) -> DataFrame:
    def estimate_group(group: pa.Table) -> pa.Table:
        values = {name: [value.tolist()] for name, value in estimator(group).items()}
        return pa.table({"group": group["group"][:1], **values})

    key_type = df.schema["group"].dataType.simpleString()
    schema = f"group {key_type}, center array<double>, whitening array<array<double>>, log_det double, moved double"
    return df.groupBy("group").applyInArrow(estimate_group, schema)
