"""Decision lists learned by sequential covering and compiled to Spark CASE expressions.

Based on Cohen, "Fast effective rule induction" (1995): grow a conjunction of thresholds on two thirds of the examples
by information gain, prune trailing conditions on the remaining third, remove the covered examples, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MIN_PRECISION = 0.8
"""Minimum precision a rule must reach on the examples it covers, after add-one smoothing."""

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Features) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule for each row as a string, or null if no rule matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.covers(features), str(rule)),
            self.rules,
            case_expr,
        )


def _find_best_split(
    features: Features, positive: np.ndarray, weights: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the split with the highest information gain on the rows in `mask`, breaking ties by widest margin."""
    log_prior = np.log2(weights[mask & positive].sum() / weights[mask].sum())
    best_split, best_score = None, (1e-6, 0.0)
    for name, column in features.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        cum_positive, cum_total = (
            np.cumsum(np.bincount(inverse, w[mask]))
            for w in (weights * positive, weights)
        )
        for above in (True, False) if len(values) > 1 else ():
            pos_weight, total_weight = (
                cum[-1] - cum[:-1] if above else cum[:-1]
                for cum in (cum_positive, cum_total)
            )
            gains = np.round(
                pos_weight
                * (np.log2(np.maximum(pos_weight, 1e-12) / total_weight) - log_prior),
                6,
            )
            index = gains.argmax()
            score = (
                gains[index],
                (values[index + 1] - values[index]) / column[mask].std(),
            )
            if score > best_score:
                best_split = Condition(
                    name, above, float(values[index : index + 2].mean())
                )
                best_score = score
    return best_split


def _grow_rule(
    features: Features, positive: np.ndarray, weights: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    conditions = []
    while (mask & ~positive).any() and (
        condition := _find_best_split(features, positive, weights, mask)
    ):
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    positive: np.ndarray,
    weights: np.ndarray,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn rules that cover the positive examples. The list is empty unless both classes are present.

    `weights` is the number of rows each example represents. Learning stops at the first rule below
    `min_precision`, which favors precision over recall.
    """
    rules = []
    uncovered = np.ones(len(positive), bool)
    while (uncovered & positive).any():
        rank_in_class = np.where(
            positive, np.cumsum(uncovered & positive), np.cumsum(uncovered & ~positive)
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        conditions = _grow_rule(features, positive, weights, uncovered & ~prune_mask)
        if not conditions:
            break
        prune_scores = (
            np.where(positive, 1 - min_precision, -min_precision) * weights * prune_mask
        )
        candidates = (
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        )
        rule = max(
            candidates,
            key=lambda candidate: prune_scores[candidate.covers(features)].sum(),
        )
        covered = uncovered & rule.covers(features)
        precision = weights[covered & positive].sum() / weights[covered].sum()
        if (precision * covered.sum() + 1) / (covered.sum() + 2) < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))
