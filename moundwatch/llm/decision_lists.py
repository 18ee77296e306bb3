"""Decision lists: ordered, human-readable threshold rules that Spark evaluates as a single CASE expression.

Rules are learned by sequential covering, as in Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction on
two thirds of the rows, prune it on the remaining third, remove the rows it covers, and repeat.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    measure: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or a pandas DataFrame."""
        value = features[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the rule on Spark columns or a pandas DataFrame."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class CoveringSettings:
    """Sequential covering settings. Rules must meet `min_support` and `min_precision` to avoid fitting label noise.

    Learning stops when too few target rows remain, or after `max_rules` accepted or `max_rejections` rejected rules.
    """

    max_rules: int = 20
    max_rejections: int = 20
    max_conditions: int = 4
    min_support: int = 4
    min_support_share: float = 0.002
    min_precision: float = 0.8
    seed: int = 0


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the text of the first rule that matches each row, or null if none does."""
    if not rules:
        return F.lit(None).cast("string")
    first, *rest = ((rule.covers(features), str(rule)) for rule in rules)
    return reduce(
        lambda case_expr, branch: case_expr.when(*branch), rest, F.when(*first)
    )


def learn_rules(
    features: pd.DataFrame,
    is_target: np.ndarray,
    settings: CoveringSettings = CoveringSettings(),
) -> tuple[Rule, ...]:
    """Learn an ordered list of rules that cover the target rows with few false positives.

    Rows covered by a rejected rule are excluded from growing so the search advances, but still used for evaluation.
    """
    rng = np.random.default_rng(settings.seed)
    rules = []
    min_support = max(
        settings.min_support, round(settings.min_support_share * len(features))
    )
    is_active = np.ones(len(features), dtype=bool)
    n_rejections = 0
    while len(rules) < settings.max_rules and n_rejections < settings.max_rejections:
        prune_mask = _stratified_holdout_mask(is_target, rng)
        grow_mask = is_active & ~prune_mask
        conditions = _grow_rule(
            features[grow_mask],
            is_target[grow_mask],
            settings.max_conditions,
            2 * min_support // 3,
        )
        if not conditions or is_target[is_active].sum() < min_support:
            break
        rule = _prune_rule(conditions, features[prune_mask], is_target[prune_mask])
        covered = rule.covers(features).to_numpy()
        passes_holdout = (
            2 * is_target[covered & prune_mask].sum() > (covered & prune_mask).sum()
        )
        if (
            not passes_holdout
            or covered.sum() < min_support
            or is_target[covered].mean() < settings.min_precision
        ):
            is_active = is_active & ~covered
            n_rejections = n_rejections + 1
            continue
        rules.append(rule)
        features = features[~covered]
        is_target = is_target[~covered]
        is_active = is_active[~covered]
    return tuple(rules)


def _stratified_holdout_mask(
    is_target: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask that selects a random third of the rows in each class."""
    mask = np.zeros(len(is_target), dtype=bool)
    mask[np.lexsort((rng.random(len(is_target)), is_target))[::3]] = True
    return mask


def _grow_rule(
    features: pd.DataFrame, is_target: np.ndarray, max_conditions: int, min_support: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only target rows are covered or no condition has positive gain."""
    conditions = []
    while len(conditions) < max_conditions and is_target.any() and not is_target.all():
        candidates = [
            split
            for name in features
            for split in _find_best_splits(
                name, features[name].to_numpy(), is_target, min_support
            )
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, is_target = features[covered], is_target[covered]
    return conditions


def _find_best_splits(
    feature_name: str, values: np.ndarray, is_target: np.ndarray, min_support: int
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, normalized gap around the threshold, condition)."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_target[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    best_splits = []
    for above in (False, True):
        n_covered = len(values) - split_indices - 1 if above else split_indices + 1
        positives = (
            cum_positives[-1] - cum_positives[split_indices]
            if above
            else cum_positives[split_indices]
        )
        gains = np.where(
            positives >= min_support,
            positives
            * np.log2(np.maximum(positives, 1) / n_covered / is_target.mean()),
            0,
        )
        low, high = values[split_indices[gains.argmax()] + np.arange(2)]
        best_splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature_name, above, float(low + high) / 2),
            )
        )
    return best_splits


def _prune_rule(
    conditions: Sequence[Condition], features: pd.DataFrame, is_target: np.ndarray
) -> Rule:
    """Return the shortest prefix of `conditions` that maximizes accuracy on the holdout rows."""
    candidates = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        candidates,
        key=lambda rule: np.where(is_target, 1, -1)[
            rule.covers(features).to_numpy()
        ].sum(),
    )
