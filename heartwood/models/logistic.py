"""Unpenalised logistic regression by Newton's method, with one distributed pass per iteration.

Spark ML's solvers return weights even for collinear terms or separable classes, where no unique finite maximum of the
likelihood exists. This solver reports non-convergence instead.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit

from heartwood.functions.columns import all_of
from heartwood.storage import materialize

MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-7
# The information matrix is treated as singular if, scaled to a unit diagonal, it has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


class LogisticFit(NamedTuple):
    """The result of a fit. All coefficients are None if it did not converge."""

    coefficients: dict[str, float | None]
    n_rows: int
    iterations: int
    converged: bool


class _LikelihoodStats(NamedTuple):
    n_rows: float
    log_likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray


def _evaluate_likelihood(
    patterns_df: DataFrame, weights: np.ndarray
) -> _LikelihoodStats:
    """Compute the log-likelihood and its derivatives at ``weights``. Each task emits a short vector of partial sums."""
    n_terms = len(weights)
    n_stats = 2 + n_terms + n_terms * n_terms

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_stats)
        for batch in batches:
            *terms, positives, negatives = (
                values.to_numpy() for values in batch.columns
            )
            x = np.array(terms)
            log_odds = np.einsum("t,tr->r", weights, x)
            log_p = -np.logaddexp(0.0, -log_odds)
            log_q = -np.logaddexp(0.0, log_odds)
            p = np.exp(log_p)
            q = np.exp(log_q)
            n = positives + negatives
            gradient = np.einsum("tr,r->t", x, positives * q - negatives * p)
            information = np.einsum("sr,tr->st", x * (n * p * q), x)
            sums += np.hstack(
                [
                    n.sum(),
                    (positives * log_p + negatives * log_q).sum(),
                    gradient,
                    information.ravel(),
                ]
            )
        yield pa.record_batch([np.arange(n_stats), sums], names=["place", "value"])

    sums = np.zeros(n_stats)
    partial_sums_df = patterns_df.mapInArrow(
        aggregate_partition, "place long, value double"
    )
    for index, value in partial_sums_df.groupBy("place").sum("value").collect():
        sums[index] = value
    return _LikelihoodStats(
        sums[0],
        sums[1],
        sums[2 : 2 + n_terms],
        sums[2 + n_terms :].reshape(n_terms, n_terms),
    )


def _newton_step(stats: _LikelihoodStats) -> np.ndarray | None:
    """Return the Newton step, or None if the information matrix is singular or non-finite."""
    scale = np.sqrt(np.diag(stats.curvature))
    if not (np.isfinite(stats.curvature).all() and scale.all()):
        return None
    scaled = stats.curvature / scale / scale[:, None]
    if np.linalg.eigvalsh(scaled)[0] < SINGULARITY_TOLERANCE:
        return None
    return np.linalg.solve(scaled, stats.gradient / scale) / scale


def fit_logistic(df: DataFrame, terms: Mapping[str, Column], label: str) -> LogisticFit:
    """Fit an intercept and one weight per term on the rows with label 0 or 1 and no null terms.

    Rows with identical terms are pre-aggregated, so each iteration reads every covariate pattern only once.
    """
    columns = {"intercept": lit(1.0), **terms}
    patterns_df = materialize(
        df.filter(col(label).isin(0, 1))
        .groupBy(*(term.cast("double").alias(name) for name, term in columns.items()))
        .agg(
            count_if(col(label) == 1).alias("_positives"),
            count_if(col(label) == 0).alias("_negatives"),
        )
        .filter(all_of(isnotnull(name) for name in columns))
    )
    weights = np.zeros(len(columns))
    stats = _evaluate_likelihood(patterns_df, weights)
    n_rows = int(stats.n_rows)
    iterations = 0
    step = _newton_step(stats)
    term_rms = np.sqrt(4 * np.diag(stats.curvature) / max(n_rows, 1))

    # If the maximum is at infinity the steps never shrink, so the fit hits MAX_ITERATIONS or becomes singular.
    while step is not None and iterations < MAX_ITERATIONS:
        iterations += 1
        if (np.abs(step) <= STEP_TOLERANCE * (np.abs(weights) + 1 / term_rms)).all():
            return LogisticFit(
                dict(zip(columns, (weights + step).tolist())), n_rows, iterations, True
            )
        next_stats = _evaluate_likelihood(patterns_df, weights + step)
        if next_stats.log_likelihood >= stats.log_likelihood * (1 + 1e-12):
            weights = weights + step
            stats = next_stats
            step = _newton_step(next_stats)
        else:
            step = step / 2
    return LogisticFit(dict.fromkeys(columns), n_rows, iterations, False)
