"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown one threshold at a time on two thirds of the examples, then pruned on the other
third. The examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Precision is smoothed with this many pseudo-examples at the base rate (the m-estimate).
# A pure threshold then outranks a broader one that also covers good documents.
_PRIOR_EXAMPLES = 8

# A rule is accepted if its true positives exceed its false positives on the holdout set by this
# many standard deviations under a 50/50 null hypothesis. This avoids fitting rules to label noise.
_MIN_SIGNIFICANCE = 1.7

Features = Mapping[str, Column] | pd.DataFrame


@dataclass(frozen=True)
class Threshold:
    """A predicate of the form ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> Column | pd.Series:
        """Evaluate the predicate for each row, on Spark columns or a pandas DataFrame."""
        feature = features[self.feature]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that rejects a document."""

    thresholds: tuple[Threshold, ...]

    def covers(self, features: Features) -> Column | pd.Series:
        """Return whether each row satisfies all thresholds."""
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr

    def __str__(self) -> str:
        return (
            "".join(f"if {rule}: reject\n" for rule in self.rules) + "otherwise: keep"
        )


def fit_decision_list(examples: pd.DataFrame) -> DecisionList:
    """Learn rules that predict the ``bad`` label. All other columns are numeric features.

    Every third row of each class is held out for pruning, so rows should be in random order.
    """
    rules = []
    while examples["bad"].any():
        is_holdout = examples.groupby("bad").cumcount() % 3 == 0
        rule = _prune_rule(_grow_rule(examples[~is_holdout]), examples[is_holdout])
        if rule is None:
            break
        rules.append(rule)
        examples = examples[~rule.covers(examples)]
    return DecisionList(tuple(rules))


def _grow_rule(examples: pd.DataFrame) -> list[Threshold]:
    """Greedily add the highest-precision threshold until precision stops improving."""
    base_rate = examples["bad"].mean()
    thresholds, precision = [], base_rate
    while examples["bad"].nunique() == 2:
        candidates = (
            _best_threshold(examples, feature, above, base_rate)
            for feature in examples.columns.drop("bad")
            for above in (True, False)
        )
        candidate_precision, threshold = max(
            candidates, key=lambda candidate: candidate[0]
        )
        if candidate_precision <= precision:
            break
        thresholds = [*thresholds, threshold]
        precision = candidate_precision
        examples = examples[threshold.holds(examples)]
    return thresholds


def _best_threshold(
    examples: pd.DataFrame, feature: str, above: bool, base_rate: float
) -> tuple[float, Threshold | None]:
    """Return the estimated precision and threshold of the best midpoint split on a feature."""
    values, ranks = np.unique(examples[feature], return_inverse=True)
    if len(values) < 2:
        return 0, None
    n_covered = np.bincount(ranks).cumsum()[:-1]
    n_true_positives = np.bincount(ranks, examples["bad"]).cumsum()[:-1]
    if above:
        n_covered = len(examples) - n_covered
        n_true_positives = examples["bad"].sum() - n_true_positives
    precisions = (n_true_positives + _PRIOR_EXAMPLES * base_rate) / (
        n_covered + _PRIOR_EXAMPLES
    )
    best_idx = precisions.argmax()
    return precisions[best_idx], Threshold(
        feature, above, float(values[best_idx : best_idx + 2].mean())
    )


def _prune_rule(thresholds: list[Threshold], examples: pd.DataFrame) -> Rule | None:
    """Return the significant rule prefix with the lowest error (shortest on ties), or None."""
    best_rule, best_margin = None, 0
    for length in range(1, len(thresholds) + 1):
        rule = Rule(tuple(thresholds[:length]))
        covered_labels = examples["bad"][rule.covers(examples)]
        margin = 2 * covered_labels.sum() - len(covered_labels)
        if (
            margin > best_margin
            and margin >= _MIN_SIGNIFICANCE * len(covered_labels) ** 0.5
        ):
            best_rule, best_margin = rule, margin
    return best_rule
