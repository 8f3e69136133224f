"""Sparse rule ensembles (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression
selects a few of them, which are compiled into a single readable, editable column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.llm.arrays import sigmoid

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_TOLERANCE = 1e-5


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a mapping of arrays or a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, [condition.holds(features) for condition in rule])


def _find_best_split(
    features: Statistics, residuals: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold that minimise squared error, or None if there is no gain."""
    best_split = None
    best_gain = 1e-9
    n_rows = len(residuals)
    n_left = np.arange(1, n_rows)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
        )
        gains = is_valid * left_sums**2 * n_rows / (n_left * (n_rows - n_left))
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (name, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def _grow_tree(
    features: Statistics, residuals: np.ndarray, max_depth: int, path: Rule = ()
) -> Iterator[tuple[Rule, float]]:
    """Yield the rule of each node below `path`, with its mean residual minus its parent's."""
    if not max_depth or len(residuals) < 2 * _MIN_LEAF_ROWS:
        return
    if (split := _find_best_split(features, residuals)) is None:
        return
    for above in (False, True):
        condition = Condition(split[0], above, split[1])
        mask = condition.holds(features)
        rule = (
            *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
            condition,
        )
        yield rule, residuals[mask].mean() - residuals.mean()
        subset = {name: values[mask] for name, values in features.items()}
        yield from _grow_tree(subset, residuals[mask], max_depth - 1, rule)


def _generate_candidate_rules(
    features: Statistics, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
):
    """Extract rules from boosted trees, each fitted on a random subsample of rows and features."""
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(labels))
    rule_masks = {}
    for _ in range(n_trees):
        row_mask = rng.random(len(labels)) < 0.7
        names = rng.permutation(list(features))[: (2 * len(features) + 2) // 3].tolist()
        # The second derivative of the logistic loss is at most 1/4, so this step cannot overshoot.
        steps = 4 * (labels - sigmoid(logits))
        for rule, step in _grow_tree(
            {n: features[n][row_mask] for n in names}, steps[row_mask], max_depth
        ):
            rule_masks[rule] = _evaluate_rule(rule, features)
            logits += _LEARNING_RATE * step * rule_masks[rule]
    return rule_masks


def fit_lasso_logistic(
    columns: list[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit L1-regularised logistic regression on boolean columns; return the intercept and weights.

    Uses cyclic coordinate descent, alternating active-set sweeps with full sweeps until every
    weight has converged to within the tolerance.
    """
    row_indices = [np.arange(len(labels)), *map(np.flatnonzero, columns)]
    penalties = [0.0, *[penalty * len(labels)] * len(columns)]
    weights = np.zeros(len(row_indices))
    logits = np.zeros(len(labels))

    def update_coordinates(coordinates) -> bool:
        max_change = 0.0
        for j in coordinates:
            probabilities = sigmoid(logits[row_indices[j]])
            gradient = (probabilities - labels[row_indices[j]]).sum()
            hessian = probabilities @ (1 - probabilities) + 1e-9
            newton_numerator = weights[j] * hessian - gradient
            optimum = (
                np.sign(newton_numerator)
                * max(abs(newton_numerator) - penalties[j], 0.0)
                / hessian
            )
            step = min(max(optimum - weights[j], -1.0), 1.0)
            weights[j] += step
            logits[row_indices[j]] += step
            max_change = max(max_change, abs(step) * hessian)
        return max_change > _TOLERANCE * len(labels)

    while update_coordinates(range(len(row_indices))):
        while update_coordinates(np.flatnonzero(weights)):
            pass
    return float(weights[0]), weights[1:]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds of label 1 are `intercept` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Statistics,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 1e-3,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit the ensemble. If either class is missing, fit only a smoothed log-odds intercept."""
        n_positive = int(labels.sum())
        if n_positive in (0, len(labels)):
            return cls(
                float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))), {}
            )
        candidates = _generate_candidate_rules(
            features, labels, n_trees, max_depth, seed
        )
        # Deduplicate rules that match the same examples, keeping the shortest.
        longest_first = sorted(candidates, key=len, reverse=True)
        rules = list(
            {np.packbits(candidates[r]).tobytes(): r for r in longest_first}.values()
        )
        intercept, weights = fit_lasso_logistic(
            [candidates[rule] for rule in rules], labels, penalty
        )
        return cls(intercept, {rule: float(w) for rule, w in zip(rules, weights) if w})

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])
