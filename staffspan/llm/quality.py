"""An interpretable, RuleFit-style quality classifier (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: conjunctions of thresholds on text statistics.
L1-regularized logistic regression selects a few, which compile to one Spark column expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.llm.learning import fit_cumulative_logit, sample_labelled_docs
from staffspan.llm.sparse import build_count_matrix
from staffspan.llm.text_statistics import STATISTICS, text_statistics
from staffspan.sources.schemas import get_unused_column_name

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2

# A struct column when scoring in Spark, or NumPy arrays keyed by name during training.
Statistics = Column | Mapping[str, np.ndarray]


class SplitCondition(NamedTuple):
    statistic: str
    above: bool
    value: float

    def holds(self, statistics: Statistics) -> Column | np.ndarray:
        feature = statistics[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


class Rule(NamedTuple):
    limits: tuple[SplitCondition, ...]

    def holds(self, statistics: Statistics) -> Column | np.ndarray:
        return reduce(
            operator.and_, (condition.holds(statistics) for condition in self.limits)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.limits))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(F.when(rule.holds(statistics), weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        lines = (f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    max_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a classifier that predicts ``labels[label_col]`` (1 = good, 0 = poor) from text alone.

    Trains on a sample of at most ``max_rows`` labelled documents. If either class is missing, the
    model has no rules and scores every text with the smoothed positive rate.
    """
    sample_df = sample_labelled_docs(docs, labels, label_col, max_rows, seed)
    features_df = sample_df.select(
        "doc_id", "label", text_statistics("text").alias("measured")
    )
    table = (
        features_df.select("doc_id", "label", "measured.*").toArrow().sort_by("doc_id")
    )
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    is_good = table["label"].to_numpy() > 0
    rules = _generate_candidate_rules(
        statistics, is_good, trees, depth, np.random.default_rng(seed)
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))), {}
        )

    examples = np.column_stack([is_good, *(rule.holds(statistics) for rule in rules)])
    packed, counts = np.unique(
        np.packbits(examples, axis=1), axis=0, return_counts=True
    )
    patterns = np.unpackbits(packed, axis=1, count=len(rules) + 1)
    matrix = build_count_matrix(
        *np.nonzero(patterns[:, 1:]), (len(patterns), len(rules))
    )
    weights, thresholds = fit_cumulative_logit(matrix, patterns[:, 0], counts, lasso)
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(-float(thresholds[0]), nonzero_weights)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is of good quality.

    Null or empty text is scored normally, with all statistics set to 0. Rows are scored
    independently, without a shuffle. Empty input returns an empty DataFrame.
    """
    stats_col = get_unused_column_name(docs, "statistics")
    features_df = docs.withColumn(stats_col, text_statistics("text"))
    return features_df.withColumn("score", model.probability(F.col(stats_col))).drop(
        stats_col
    )


def _generate_candidate_rules(
    statistics: Mapping[str, np.ndarray],
    is_good: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> list[Rule]:
    """Fit boosted trees and extract a rule per node, keeping the shortest per matched row set."""
    if is_good.all() or not is_good.any():
        return []
    residuals = is_good - is_good.mean()
    rules_by_mask = {}
    for _ in range(num_trees):
        names = rng.permutation(STATISTICS)[: len(STATISTICS) // 2].tolist()
        rows = np.flatnonzero(rng.random(len(is_good)) < 0.7)
        predictions = np.zeros(len(is_good))
        for rule in _tree_paths(
            {name: statistics[name] for name in names}, residuals, rows, max_depth
        ):
            mask = rule.holds(statistics)
            predictions[mask] = residuals[mask].mean()
            rules_by_mask.setdefault(np.packbits(mask).tobytes(), []).append(rule)
        residuals -= _LEARNING_RATE * predictions
    return [
        min(rules, key=lambda rule: len(rule.limits))
        for rules in rules_by_mask.values()
    ]


def _tree_paths(
    statistics: Mapping[str, np.ndarray],
    targets: np.ndarray,
    rows: np.ndarray,
    max_depth: int,
    path: tuple[SplitCondition, ...] = (),
) -> Iterator[Rule]:
    """Fit a least-squares regression tree on ``rows`` and yield each node's rule in preorder."""
    if len(path) == max_depth or len(rows) < 2 * _MIN_LEAF_ROWS:
        return
    (gain, threshold), name = max(
        (_find_best_split(values[rows], targets[rows]), name)
        for name, values in statistics.items()
    )
    if gain > 1e-9:
        for condition in (
            SplitCondition(name, False, threshold),
            SplitCondition(name, True, threshold),
        ):
            yield Rule((*path, condition))
            child_rows = rows[condition.holds(statistics)[rows]]
            yield from _tree_paths(
                statistics, targets, child_rows, max_depth, (*path, condition)
            )


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the squared-error reduction and threshold of the best split on ``values``."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(targets[order] - targets.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = n_left[::-1]
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_right)
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum ``terms`` as a tree of logarithmic depth, as Spark analyses expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
