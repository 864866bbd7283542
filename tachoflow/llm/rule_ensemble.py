"""A sparse ensemble of conjunctive rules (Friedman and Popescu, 2008), which compiles to a column expression.

Shallow gradient-boosted trees generate the candidate rules, one per path from a root. L1-regularized (lasso)
logistic regression then selects a small subset. Fitting uses a bounded in-memory sample; scoring is native Spark.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

TREES = 40
TREE_DEPTH = 3
MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.3

# The log-likelihood gain required per unit of weight, summed over the whole sample.
L1_PENALTY = 0.5
NEWTON_STEPS = 25
SWEEPS = 30
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def on(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of feature arrays or on a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    """Return a boolean mask or column that is true where all of the rule's conditions hold."""
    return reduce(operator.and_, (condition.on(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        penalty: float = L1_PENALTY,
    ) -> "RuleEnsemble":
        """Fit to 0/1 labels, falling back to the smoothed class prior if no rule separates the classes."""
        rules = (
            list(dict.fromkeys(_boosted_paths(features, labels)))
            if 0 < labels.sum() < len(labels)
            else []
        )
        if not rules:
            return cls(
                float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
            )
        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask = {
            np.packbits(evaluate_rule(rule, features)).tobytes(): rule
            for rule in reversed(sorted(rules, key=len))
        }
        rules = sorted(rules_by_mask.values(), key=lambda rule: (len(rule), rule))
        matches = np.column_stack([evaluate_rule(rule, features) for rule in rules])
        intercept, *weights = _lasso_logistic(matches, labels, penalty)
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        terms = [
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _boosted_paths(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Iterator[Rule]:
    """Yield the path to every node of the boosted trees. Each fits the residuals on half the rows and features."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(TREES):
        names = rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        sampled_features = {name: features[name] for name in names}
        in_sample = rng.random(len(labels)) < 0.5
        probability = _sigmoid(log_odds)
        residuals = labels - probability
        hessian = probability * (1 - probability)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            rows = np.flatnonzero(in_node & in_sample)
            split = (
                _best_split(sampled_features, residuals, rows)
                if len(path) < TREE_DEPTH
                else None
            )
            if split is None:
                log_odds[in_node] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessian[rows].sum() + 1)
                )
                continue
            for branch in (split, split._replace(above=False)):
                nodes.append(((*path, branch), in_node & branch.on(features)))
                yield tuple(
                    sorted(
                        {
                            condition[:2]: condition for condition in (*path, branch)
                        }.values()
                    )
                )


def _best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Find the split that most reduces the rows' squared error, with its threshold midway between two values."""
    if len(rows) < 2 * MIN_LEAF_ROWS:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    left_counts = np.arange(1, len(rows))
    scale = (
        (np.minimum(left_counts, left_counts[::-1]) >= MIN_LEAF_ROWS)
        * len(rows)
        / (left_counts * left_counts[::-1])
    )
    best_gain, best_condition = 1e-9, None
    for name, column in features.items():
        order = np.argsort(column[rows])
        values = column[rows[order]]
        gains = np.cumsum(centred[order])[:-1] ** 2 * scale * (values[1:] > values[:-1])
        index = gains.argmax()
        if gains[index] > best_gain:
            best_gain = gains[index]
            best_condition = Condition(
                name, True, float(values[index : index + 2].mean())
            )
    return best_condition


def _lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Return the intercept and weights that minimize L1-penalized log loss, using proximal Newton steps."""
    _, first_indices, group_ids = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack([np.ones(len(first_indices)), matches[first_indices]])
    counts = np.bincount(group_ids.ravel())
    positive_counts = np.bincount(group_ids.ravel(), labels)
    penalties = np.r_[0, np.full(matches.shape[1], penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - positive_counts @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probability = _sigmoid(design @ weights)
        gradient = design.T @ (counts * probability - positive_counts)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt(counts * np.maximum(probability * (1 - probability), 1e-6))[
                :, None
            ]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        previous_loss = loss(weights)
        weights = min(
            (weights + step * step_size for step_size in (1, 0.5, 0.25, 0.1, 0)),
            key=loss,
        )
        if previous_loss - loss(weights) < TOLERANCE:
            break
    return weights.tolist()


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step that minimizes the L1-penalized quadratic approximation of the loss, by soft thresholding."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(SWEEPS):
        previous_weights = weights.copy()
        for i, curvature in enumerate(hessian.diagonal()):
            unpenalized = weights[i] - current_gradient[i] / curvature
            shrinkage = penalties[i] / curvature
            new_weight = unpenalized - min(max(unpenalized, -shrinkage), shrinkage)
            if new_weight != weights[i]:
                current_gradient += hessian[i] * (new_weight - weights[i])
                weights[i] = new_weight
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights - initial_weights
