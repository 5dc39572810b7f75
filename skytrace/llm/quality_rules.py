"""Readable quality rules: a decision list learned by sequential covering.

Each rule is a conjunction of thresholds on text measures that picks out poor
texts. A rule is grown condition by condition on one part of the labelled texts
and pruned on the other; the texts it covers are set aside, and the next rule is
learned from the rest. The list becomes one ordered Spark expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of
from .statistics import counts_of

#: Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000
MAX_CONDITIONS = 4
MAX_RULES = 12
#: Share of poor texts that a rule must have among those it covers, on both parts.
PRECISION = 0.9
CANDIDATE_CUTS = 64

#: The measures that conditions are about, each as a numerator and a denominator of counts.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


class Condition(NamedTuple):
    measure: str
    above: bool
    cut: float

    def holds(self, measures: pd.DataFrame) -> np.ndarray:
        values = measures[self.measure].to_numpy()
        return values > self.cut if self.above else values <= self.cut


Rule = tuple[Condition, ...]


def measure(name: str) -> Column:
    """One measure over the count columns; a ratio to 0 is 0."""
    above, below = MEASURES[name]
    if below is None:
        return F.col(above).cast("double")
    return F.when(F.col(below) > 0, F.col(above) / F.col(below)).otherwise(0.0)


def covers(rule: Rule, measures: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(measures) for c in rule]) if rule else np.ones(len(measures), bool)


def learn_rules(measures: pd.DataFrame, poor: np.ndarray) -> list[Rule]:
    """Rules that cover poor texts, in the order in which they were learned; none if no rule is precise enough.

    Every third text is kept for pruning.
    """
    rules: list[Rule] = []
    for_pruning = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), bool)
    while len(rules) < MAX_RULES and (poor & left & ~for_pruning).any():
        grow, prune = left & ~for_pruning, left & for_pruning
        rule = _prune(_grow(measures[grow], poor[grow]), measures[prune], poor[prune])
        covered = covers(rule, measures) & left
        if not rule or not covered.any() or poor[covered].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _grow(measures: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only poor texts are covered.

    A cut lies halfway between two neighbouring values, as far as can be from both.
    """
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and not poor.all():
        base = np.log2(poor.mean())
        best_gain, best = 0.0, None
        for name in measures:
            values = measures[name].to_numpy()
            order = np.argsort(values, kind="stable")
            sorted_values, hits = values[order], np.append(0, np.cumsum(poor[order]))
            cuts = np.unique(np.quantile(values[poor], np.linspace(0, 1, CANDIDATE_CUTS)))
            cuts = np.unique(np.concatenate([cuts, np.quantile(values[~poor], np.linspace(0, 1, CANDIDATE_CUTS))]))
            cuts = cuts[cuts >= sorted_values[0]]
            below = np.searchsorted(sorted_values, cuts, side="right")
            cuts = (sorted_values[below - 1] + sorted_values[np.minimum(below, len(values) - 1)]) / 2
            for above, n, p in ((False, below, hits[below]), (True, len(values) - below, hits[-1] - hits[below])):
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - base)
                if gain.max() > best_gain + 1e-9:
                    best_gain, best = gain.max(), Condition(name, above, float(cuts[gain.argmax()]))
        if best is None:
            break
        rule += (best,)
        held = best.holds(measures)
        measures, poor = measures[held], poor[held]
    return rule


def _prune(rule: Rule, measures: pd.DataFrame, poor: np.ndarray) -> Rule:
    """The beginning of the rule that has the best balance of poor over good texts; the shortest of equals."""

    def worth(length: int) -> float:
        covered = poor[covers(rule[:length], measures)]
        return (2 * covered.sum() - len(covered)) / len(covered) if len(covered) else -1.0

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule and len(poor) else rule


def rules_expression(rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that covers a text rejects it."""
    verdict = None
    for rule in rules:
        condition = F.lit(True)
        for name, above, cut in rule:
            condition &= measure(name) > cut if above else measure(name) <= cut
        verdict = F.when(condition, F.lit(False)) if verdict is None else verdict.when(condition, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def train_rules(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = SAMPLE) -> list[Rule]:
    """Learn rules from at most ``sample`` documents with a ``quality`` in ``labels``, taken by the hash of their ids."""
    learn_from = F.lit(True) if learn_from is None else learn_from
    chosen = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null").filter(learn_from)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    counted = documents_of(docs).join(chosen, "doc_id").select("doc_id", "quality", counts_of("text").alias("c")).select("doc_id", "quality", "c.*")
    table = counted.select("doc_id", "quality", *[measure(m).alias(m) for m in MEASURES]).toPandas().sort_values("doc_id")
    return learn_rules(table[list(MEASURES)].reset_index(drop=True), (table["quality"] == 0).to_numpy())


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, all counts and ``kept`` of every row of ``docs``; a null text counts as empty."""
    counted = documents_of(docs).select("doc_id", counts_of("text").alias("c")).select("doc_id", "c.*")
    return counted.withColumn("kept", rules_expression(rules))
