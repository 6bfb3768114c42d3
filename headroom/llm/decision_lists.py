"""Learn ordered threshold rules by sequential covering (Cohen, Fast Effective Rule Induction)."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        """Format the rule as a human-readable SQL predicate."""
        return " AND ".join(map(str, self.conditions))

    def covers(self, features: Features, mask: np.ndarray) -> np.ndarray:
        for feature, above, threshold in self.conditions:
            mask = mask & ((features[feature] > threshold) == above)
        return mask


def first_match(rules: list[Rule]) -> str:
    """Build a SQL expression that returns the text of the first matching rule, or null."""
    cases = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in rules)
    return f"CASE {cases} END" if rules else "CAST(NULL AS STRING)"


def learn_rules(
    features: Features,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that predict the boolean `target` from examples that are already shuffled.

    Each rule is grown on two thirds of the rows not yet covered and pruned on the held-out third.
    Learning stops at the first rule that has no positive holdout score, covers fewer than
    `min_support` positives, or falls below `min_precision`.
    """
    rules, uncovered = [], np.ones(len(target), bool)
    while (target & uncovered).sum() >= min_support:
        holdout = np.zeros(len(target), bool)
        for class_mask in (target, ~target):
            holdout[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        unpruned_rule = _grow_rule(features, target, uncovered & ~holdout)
        if not unpruned_rule.conditions:
            break
        rule = _prune_rule(unpruned_rule, features, target, holdout)
        covered = rule.covers(features, uncovered)
        min_positives = max(min_support, min_precision * covered.sum())
        if (
            _score_rule(rule, features, target, holdout) <= 0
            or target[covered].sum() < min_positives
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(features: Features, target: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the highest-gain condition until only positives are covered or no split has any gain."""
    rule = Rule(())
    while not target[covered].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], target[covered])
        ]
        if not splits:
            break
        rule = Rule((*rule.conditions, max(splits)[-1]))
        covered = rule.covers(features, covered)
    return rule


def _find_best_splits(name: str, values: np.ndarray, target: np.ndarray):
    """Yield (FOIL gain, margin, condition) for the best `<=` and `>` splits with positive gain."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return
    rows_below = np.bincount(level_indices).cumsum()[:-1]
    positives_below = np.bincount(level_indices, target).cumsum()[:-1]
    for above, positives, row_counts in (
        (False, positives_below, rows_below),
        (True, target.sum() - positives_below, len(target) - rows_below),
    ):
        gains = positives * np.log(
            np.maximum(positives, 1) / row_counts / target.mean()
        )
        best = gains.argmax()
        low = float(levels[best])
        high = float(levels[best + 1])
        if gains[best] > 0:
            margin = (high - low) / np.ptp(levels)
            yield gains[best], margin, Condition(name, above, _round_between(low, high))


def _round_between(low: float, high: float) -> float:
    """Return a value with few significant digits near the midpoint of `low` and `high`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _score_rule(
    rule: Rule, features: Features, target: np.ndarray, mask: np.ndarray
) -> int:
    """Return the rule's true positives minus false positives over the rows in `mask`."""
    covered_labels = target[rule.covers(features, mask)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _prune_rule(
    rule: Rule, features: Features, target: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the best score on the holdout set."""
    prefixes = (Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions)))
    return max(
        prefixes, key=lambda prefix: _score_rule(prefix, features, target, holdout)
    )
