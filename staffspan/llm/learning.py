"""Training utilities for both classifiers: bounded sampling and sparse cumulative-logit fitting."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.llm.sparse import SparseMatrix
from staffspan.sources.workspace import stage_to_parquet

_MAX_ITERATIONS = 1500
_TOLERANCE = 1e-7


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a seeded sample of up to ``max_rows`` docs.

    Null ids and labels are ignored. Rows sharing an id are deduplicated by taking the maximum
    label and the maximum text.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(stage_to_parquet(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_cumulative_logit(
    features: SparseMatrix,
    ranks: np.ndarray,
    counts: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an ordinal logistic regression and return its weights and increasing thresholds.

    The model is P(rank > k) = sigmoid(row @ weights - thresholds[k]), which reduces to logistic
    regression for two ranks. Every rank from 0 to the maximum must occur. ``counts`` is the number
    of examples each row represents. The L1 and L2 penalties are added to the mean loss per example.
    """
    n_features = features.shape[1]
    features_t = features.transposed()
    sample_weights = counts / counts.sum()
    rank_cdf = np.cumsum(np.bincount(ranks, sample_weights))[:-1]
    initial_thresholds = np.log(rank_cdf / (1 - rank_cdf))

    # Parameterize the thresholds as the first threshold and the log gaps, to keep them ordered.
    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = features.times_vector(weights)
        lower_margin = scores - cutpoints[ranks]
        upper_margin = cutpoints[ranks + 1] - scores
        gaps = np.diff(cutpoints[1:-1])
        gap_weights = np.diff(rank_cdf)
        # Numerically stable: P(rank) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        loss = sample_weights @ (
            np.logaddexp(0, -lower_margin) + np.logaddexp(0, -upper_margin)
        )
        loss += ridge / 2 * (weights @ weights) - gap_weights @ np.log(-np.expm1(-gaps))
        lower_error = sample_weights * sigmoid(-lower_margin)
        upper_error = sample_weights * sigmoid(-upper_margin)
        threshold_grad = (
            np.bincount(ranks, lower_error)[1:] - np.bincount(ranks, upper_error)[:-1]
        )
        shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (shift_grad[1:] - gap_weights / np.expm1(gaps))
        weight_grad = (
            features_t.times_vector(upper_error - lower_error) + ridge * weights
        )
        return loss, np.concatenate([weight_grad, shift_grad[:1], log_gap_grad])

    mean_squares = features_t.row_sums(
        features_t.values**2 * sample_weights[features_t.columns]
    )
    params = _minimise(
        objective,
        start=np.concatenate(
            [
                np.zeros(n_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        ),
        curvature=np.concatenate(
            [np.maximum(mean_squares, 1e-12) + ridge, np.ones(len(initial_thresholds))]
        ),
        lasso=np.concatenate(
            [np.full(n_features, lasso), np.zeros(len(initial_thresholds))]
        ),
    )
    return params[:n_features], unpack_thresholds(params)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    curvature: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with restarts."""
    params = start
    lookahead = start
    momentum_steps = 0
    step_scale = 1.0
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = objective(lookahead)
        while True:
            step_sizes = step_scale / curvature
            candidate = lookahead - step_sizes * gradient
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_sizes * lasso, 0
            )
            step = candidate - lookahead
            if (
                objective(candidate)[0]
                <= loss + gradient @ step + step @ (step / step_sizes) / 2 + 1e-15
            ):
                break
            step_scale /= 2
        if np.sqrt(curvature @ step**2) < _TOLERANCE * step_scale:
            return candidate
        momentum_steps = (
            momentum_steps + 1 if (step * curvature) @ (candidate - params) > 0 else 0
        )
        params, lookahead = candidate, candidate + momentum_steps / (
            momentum_steps + 3
        ) * (candidate - params)
        step_scale *= 1.1
    return params
