"""Empirical Bayes shrinkage of observed-to-expected count ratios (DuMouchel, 1999).

Each count is modelled as Poisson with mean ``ratio * expected``. The prior on the ratio is a
mixture of two gamma distributions: one for the background and one for the heavy tail.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, floor, log, pandas_udf

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Log-scale bins 10% wide: fewer than 500 bins for 64-bit counts and 1,000 for expected counts.
_BIN_WIDTH = 0.1
_GRID = np.linspace(0.0, 1.0, 129)


@dataclass(frozen=True)
class GammaMixture:
    """Gamma mixture prior on the ratio. Each field has one value per component."""

    weights: np.ndarray
    shapes: np.ndarray
    rates: np.ndarray

    @classmethod
    def from_logs(cls, log_params: np.ndarray) -> "GammaMixture":
        """Build a prior from the unconstrained logs of two shapes, two rates and the weight odds."""
        params = np.exp(log_params)
        return cls(
            np.array([params[4], 1.0]) / (1 + params[4]), params[:2], params[2:4]
        )

    def log_evidence(self, observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each component and each row's observed count."""
        shape = self.shapes[:, None]
        rate = self.rates[:, None]
        counts, inverse = np.unique(observed, return_inverse=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        log_coeff = log_gamma(shape + counts) - log_gamma(shape) - log_gamma(counts + 1)
        neg_log_kernel = shape * np.log1p(expected / rate) + observed * np.log1p(
            rate / expected
        )
        return np.log(self.weights)[:, None] + log_coeff[:, inverse] - neg_log_kernel

    def posterior(self, observed: np.ndarray, expected: np.ndarray) -> pd.DataFrame:
        """Compute the posterior geometric mean of the ratio and its 5th and 95th percentiles.

        Each posterior component is discretized on its own grid over the log ratio.
        """
        log_joint = self.log_evidence(observed, expected)
        weights = np.exp(log_joint - np.logaddexp(*log_joint))
        shape = self.shapes[:, None] + observed
        below = 5 / np.sqrt(shape) + 7 / shape
        above = np.log1p(5 / np.sqrt(shape) + 7 / shape)
        offsets = (below + above)[..., None] * (_GRID[1:] + _GRID[:-1]) / 2 - below[
            ..., None
        ]
        mass = np.exp(shape[..., None] * (offsets - np.expm1(offsets)))
        mass *= (weights / mass.sum(axis=-1))[..., None]
        mass_before = mass.cumsum(axis=-1) - mass
        mode = np.log(shape / (self.rates[:, None] + expected))

        def cdf(log_ratio: np.ndarray) -> np.ndarray:
            position = np.clip(
                (log_ratio - mode + below) / (below + above), 0, 1 - 1e-12
            )
            frac, idx = np.modf(position[..., None] * mass.shape[-1])
            base, pmf = (
                np.take_along_axis(m, idx.astype(int), -1) for m in (mass_before, mass)
            )
            return (base + frac * pmf).sum(axis=(0, 2))

        def percentile(level: float) -> np.ndarray:
            low = (mode - below).min(axis=0)
            high = (mode + above).max(axis=0)
            for _ in range(20):
                mid = (low + high) / 2
                is_low = cdf(mid) < level
                low = np.where(is_low, mid, low)
                high = np.where(is_low, high, mid)
            return np.exp(high)

        mean_log = (weights * mode + (mass * offsets).sum(axis=-1)).sum(axis=0)
        return pd.DataFrame(
            {
                "ebgm": np.exp(mean_log),
                "eb05": percentile(0.05),
                "eb95": percentile(0.95),
            }
        )


def fit_prior(cells: DataFrame, observed: str, expected: str) -> GammaMixture:
    """Fit the prior by penalized maximum likelihood on zero-truncated counts (all at least 1).

    Spark aggregates similar cells into a bounded grid of bins (data squashing; DuMouchel and
    Pregibon, 2001), and the prior is fitted to that grid by Fisher scoring. A weak L2 penalty
    towards the paper's initial values keeps the estimates finite when there is little data.
    """
    bins = [floor(log(column) / _BIN_WIDTH) for column in (observed, expected)]
    squashed = (
        cells.groupBy(bins).agg(avg(observed), avg(expected), count("*")).collect()
    )
    counts, expectations, bin_sizes = (
        np.array(sorted(squashed), dtype=float).reshape(-1, 5).T[2:]
    )
    initial = np.log([0.2, 2.0, 0.1, 4.0, 0.5])
    penalty = 0.25

    def log_probs(theta: np.ndarray) -> np.ndarray:
        prior = GammaMixture.from_logs(theta)
        log_prob_zero = -prior.shapes[:, None] * np.log1p(
            expectations / prior.rates[:, None]
        )
        prob_nonzero = prior.weights @ -np.expm1(log_prob_zero)
        return np.logaddexp(*prior.log_evidence(counts, expectations)) - np.log(
            prob_nonzero
        )

    def objective(theta: np.ndarray) -> float:
        return (
            bin_sizes @ log_probs(theta) - penalty * np.sum((theta - initial) ** 2) / 2
        )

    theta = initial
    for _ in range(200):
        deltas = 1e-5 * np.eye(len(theta))
        scores = (
            np.array([log_probs(theta + h) - log_probs(theta - h) for h in deltas])
            / 2e-5
        )
        fisher_info = (scores * bin_sizes) @ scores.T + penalty * np.eye(len(theta))
        step = np.linalg.solve(
            fisher_info, scores @ bin_sizes - penalty * (theta - initial)
        )
        step /= max(1.0, np.abs(step).max())
        best = max((theta + step / 4**k for k in range(5)), key=objective)
        if objective(best) < objective(theta) + 1e-4:
            break
        theta = best
    return GammaMixture.from_logs(theta)


def posterior_ratio(prior: GammaMixture, observed: str, expected: str) -> Column:
    """Return :meth:`GammaMixture.posterior` as a struct column, computed by a pandas UDF."""

    @pandas_udf("ebgm double, eb05 double, eb95 double")
    def score(counts: pd.Series, expectations: pd.Series) -> pd.DataFrame:
        return prior.posterior(counts.to_numpy(float), expectations.to_numpy(float))

    return score(observed, expected)
