"""Decision lists, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer 1994; Cohen 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the statistic's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first rule whose conditions all hold, or accepted if none matches."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression over the statistic columns that returns the first matching rule's text or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                [condition.holds(F.col(condition.statistic)) for condition in rule],
            )
            case_expr = case_expr.when(is_match, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rejection rules one at a time from the uncovered examples. Positive ``labels`` mark examples to reject.

    Each rule is grown on the examples outside ``holdout_mask`` and pruned on the holdout set. It is accepted if it
    covers at least ``min_support`` positives and reaches ``min_precision`` both overall and on the holdout set.
    Otherwise its positives are discarded as noise. Training stops after three such failures.
    """
    rules = []
    failures = 0
    uncovered = np.ones(len(labels), bool)
    while failures < 3 and (
        grown_rule := _grow_rule(examples, labels, uncovered & ~holdout_mask)
    ):
        rule = _prune_rule(grown_rule, examples, labels, uncovered & holdout_mask)
        covered = uncovered & _covers(rule, examples)
        precision = min(
            labels[mask].mean()
            for mask in (covered, covered & holdout_mask)
            if mask.any()
        )
        if labels[covered].sum() >= min_support and precision >= min_precision:
            rules.append(rule)
            uncovered &= ~covered
        else:
            failures += 1
            uncovered &= ~(covered & labels)
    return DecisionList(tuple(rules))


def _covers(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.statistic]) for condition in rule]
    )


def _grow_rule(examples: Examples, labels: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negatives or no condition improves it."""
    rule = ()
    while labels[mask].any() and not labels[mask].all():
        candidates = [
            candidate
            for name, values in examples.items()
            for candidate in _find_candidate_conditions(
                name, values[mask], labels[mask]
            )
        ]
        if not candidates:
            break
        *_, best_condition = max(candidates, key=lambda candidate: candidate[:2])
        rule += (best_condition,)
        mask = mask & best_condition.holds(examples[best_condition.statistic])
    return rule


def _find_candidate_conditions(
    statistic: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best condition in each direction, with its FOIL gain and its relative margin as a tiebreaker."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    counts_below = np.bincount(inverse).cumsum()[:-1]
    positives_below = np.bincount(inverse, labels).cumsum()[:-1]
    candidates = []
    for above, counts, positives in (
        (False, counts_below, positives_below),
        (True, len(labels) - counts_below, labels.sum() - positives_below),
    ):
        gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            condition = Condition(statistic, above, float(low + high) / 2)
            candidates.append(
                (
                    gains.max(),
                    (high - low) / (unique_values[-1] - unique_values[0]),
                    condition,
                )
            )
    return candidates


def _prune_rule(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best accuracy on the rows in ``mask``, or the full rule if none covers any."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[mask & _covers(rule[:length], examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    if not (mask & _covers(rule[:1], examples)).any():
        return rule
    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]
