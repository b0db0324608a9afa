"""A quality classifier from sparse rules.

Small boosted trees are grown on labelled text statistics. Every path from a
root to a node is a rule, a conjunction of thresholds; a logistic model with a
lasso penalty then weighs all rules together and drops most of them. What is
left is a short Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from logbeam.llm.decision_list import Condition, Rule, covers

_BINS = 32


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, features: dict[str, Column]) -> Column:
        """The probability that a text is good."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            tests = [features[c.feature] > c.threshold if c.above else features[c.feature] <= c.threshold for c in rule]
            total = total + F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _split(binned: np.ndarray, residual: np.ndarray, rows: np.ndarray, least: int) -> tuple[int, int] | None:
    """Feature and bin whose cut lowers the squared error most."""
    best, found = 1e-9, None
    total, n = residual[rows].sum(), len(rows)
    for f in range(binned.shape[1]):
        count = np.cumsum(np.bincount(binned[rows, f], minlength=_BINS))[:-1]
        below = np.cumsum(np.bincount(binned[rows, f], residual[rows], _BINS))[:-1]
        ok = (count >= least) & (n - count >= least)
        gain = np.where(ok, below**2 / np.maximum(count, 1) + (total - below) ** 2 / np.maximum(n - count, 1) - total**2 / n, 0)
        if gain.max() > best:
            best, found = gain.max(), (f, int(gain.argmax()))
    return found


def _tree_rules(values, names, residual, rows, depth: int, least: int) -> tuple[list[Rule], np.ndarray]:
    """The rules of one regression tree, and its predictions for all rows."""
    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, _BINS + 1)[1:-1])) for f in range(values.shape[1])]
    binned = np.stack([np.searchsorted(c, values[:, f], "left") for f, c in enumerate(cuts)], 1)
    rules, fitted = [], np.zeros(len(values))
    nodes = [((), np.ones(len(values), bool))]
    while nodes:
        path, inside = nodes.pop()
        own = rows[inside[rows]]
        if path:
            rules.append(path)
        fitted[inside] = residual[own].mean() if len(own) else 0.0
        found = _split(binned, residual, own, least) if len(path) < depth and len(own) >= 2 * least else None
        if found and found[1] < len(cuts[found[0]]):
            f, threshold = found[0], float(cuts[found[0]][found[1]])
            above = values[:, f] > threshold
            nodes.append(((*path, Condition(names[f], False, threshold)), inside & ~above))
            nodes.append(((*path, Condition(names[f], True, threshold)), inside & above))
    return rules, fitted


def _lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Accelerated proximal gradient descent; the intercept is not penalised."""
    n = len(y)
    rate = 4 / (np.linalg.norm(np.column_stack((np.ones(n), x)), 2) ** 2 / n)
    w = previous = np.zeros(x.shape[1] + 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    w[0] = np.log(share / (1 - share))
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        error = _sigmoid(ahead[0] + x @ ahead[1:]) - y
        moved = ahead - rate * np.concatenate(([error.mean()], x.T @ error / n))
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        previous, w = w, moved
    return float(w[0]), w[1:]


def learn_rule_ensemble(
    values: np.ndarray, good: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 0.002, steps: int = 600, seed: int = 7
) -> RuleEnsemble:
    """Fit on rows of text statistics. With one class or no rows the score is constant."""
    good = np.asarray(good, float)
    if not len(good) or good.min() == good.max():
        return RuleEnsemble(4.0 if not len(good) or good[0] else -4.0, [])
    random = np.random.default_rng(seed)
    score = np.full(len(good), np.log(good.mean() / (1 - good.mean())))
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = random.permutation(len(good))[: max(len(good) // 2, 1)]
        found, fitted = _tree_rules(values, names, good - _sigmoid(score), rows, depth, max(5, len(good) // 400))
        rules.update(dict.fromkeys(found))
        score += 2 * fitted
    covered = {}
    for rule in sorted(rules, key=len):
        column = covers(rule, values, names)
        if column.any() and not column.all():
            covered.setdefault(column.tobytes(), (rule, column))
    if not covered:
        return RuleEnsemble(float(score.mean()), [])
    kept, columns = zip(*covered.values(), strict=True)
    intercept, weights = _lasso_logistic(np.stack(columns, 1).astype(float), good, penalty, steps)
    return RuleEnsemble(intercept, [(rule, float(w)) for rule, w in zip(kept, weights, strict=True) if abs(w) > 1e-6])
