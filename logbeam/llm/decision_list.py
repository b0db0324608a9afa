"""Quality rules learned as a decision list by sequential covering.

Rules are grown one at a time on two thirds of the labelled rows: a rule starts
empty and takes the threshold that tells rejected from good texts best, until
it covers no good one. Conditions that don't help on the last third are pruned,
the rows it covers are set aside, and the next rule is grown, until a rule is
no longer precise enough. The result is an ordered Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray, names: list[str]) -> np.ndarray:
        column = values[:, names.index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: np.ndarray, names: list[str]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values, names) for c in rule), np.ones(len(values), bool))


def _grow(values: np.ndarray, bad: np.ndarray, names: list[str], longest: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad[inside]).any():
        p0, n0 = bad[inside].sum(), (~bad[inside]).sum()
        best = (1e-9, None)
        for f, name in enumerate(names):
            column = values[inside, f]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, 41))):
                above = column > threshold
                for side, chosen in ((True, above), (False, ~above)):
                    p, n = bad[inside][chosen].sum(), (~bad[inside][chosen]).sum()
                    if p:
                        # Information gained on the rejected texts that stay covered.
                        gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))
                        if gain > best[0]:
                            best = (gain, Condition(name, side, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values, names)
    return rule


def _worth(rule: Rule, values: np.ndarray, bad: np.ndarray, names: list[str]) -> float:
    inside = covers(rule, values, names)
    p, n = bad[inside].sum(), (~bad[inside]).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_decision_list(values: np.ndarray, good: np.ndarray, names: list[str], precision: float = 0.9, longest: int = 4, most: int = 12) -> list[Rule]:
    """Ordered rules that reject texts; ``good`` is 1 for texts to keep.

    A rule needs ``precision`` on the rows held back for pruning. Without
    rejected rows there are no rules.
    """
    bad = np.asarray(good) < 0.5
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most and bad[left & ~held].any():
        grow, prune = left & ~held, left & held
        rule = _grow(values[grow], bad[grow], names, longest)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, values[prune], bad[prune], names))
        if _worth(rule, values[prune], bad[prune], names) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~covers(rule, values, names)
    return rules


def keep_expression(rules: list[Rule], features: dict[str, Column]) -> Column:
    """False for a text that some rule rejects, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        tests = [features[c.feature] > c.threshold if c.above else features[c.feature] <= c.threshold for c in rule]
        verdict = F.when(reduce(Column.__and__, tests), F.lit(False)).otherwise(verdict)
    return verdict
