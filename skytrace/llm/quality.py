"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: negatives are never labelled. The risk of calling
unlabelled text negative, less the share that positives have in it, estimates
the risk on true negatives. That estimate cannot truly be below zero; when it
gets there, the model has started to memorise, and the step is taken back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of, new_name
from .statistics import COUNTS, counts_of, ratios, text_counts

#: Documents that the model is fitted on, at most: so many positives and as many unlabelled ones.
SAMPLE = 8_000
REJECT_BELOW = 0.3
STEPS = 1_500
RATE = 0.02
DECAY = 1e-4


class QualityModel(NamedTuple):
    """A logistic model over standardised ratios and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, counts: pd.DataFrame) -> np.ndarray:
        """The probability, from 0 to 1, that a text of these counts is good."""
        return sigmoid(self.inputs(counts) @ self.weights + self.bias)

    def inputs(self, counts: pd.DataFrame) -> np.ndarray:
        x = np.clip((ratios(counts).to_numpy(float) - self.mean) / self.scale, -8, 8)
        return np.hstack([x, x * x / 8])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(positive: pd.DataFrame, unlabelled: pd.DataFrame) -> QualityModel:
    """Estimate the class prior, then minimise the non-negative risk for logistic loss.

    Without positives or unlabelled texts there is nothing to learn, and every
    text scores 0.5.
    """
    width = ratios(unlabelled).shape[1]
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), 0.0)
    known = ratios(positive).to_numpy(float)
    model = QualityModel(known.mean(axis=0), known.std(axis=0) + 0.01, np.zeros(2 * width), 0.0)
    good, mixed = (np.hstack([model.inputs(x), np.ones((len(x), 1))]) for x in (positive, unlabelled))
    prior = class_prior(good, mixed)

    def slope(weights: np.ndarray) -> np.ndarray:
        p, u = sigmoid(good @ weights), sigmoid(mixed @ weights)
        negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        negative_slope = mixed.T @ u / len(u) - prior * (good.T @ p) / len(p)
        return prior * (good.T @ (p - 1)) / len(p) + negative_slope if negative_risk >= 0 else -negative_slope

    weights = _descend(slope, good.shape[1])
    return model._replace(weights=weights[:-1], bias=float(weights[-1]))


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of positives among the unlabelled rows ``mixed``.

    A first model tells positives from unlabelled rows. Above any of its scores
    the unlabelled have at least their share of what the positives have there,
    and just that where no negatives are left; so the smallest ratio is taken,
    with an allowance for chance; thin tails above the median are left out.
    """

    def slope(weights: np.ndarray) -> np.ndarray:
        return good.T @ (sigmoid(good @ weights) - 1) / len(good) + mixed.T @ sigmoid(mixed @ weights) / len(mixed)

    weights = _descend(slope, good.shape[1])
    of_good, of_mixed = np.sort(good @ weights), np.sort(mixed @ weights)
    cuts = np.quantile(of_good, np.linspace(0, 0.5, 51))
    above_good = 1 - np.searchsorted(of_good, cuts) / len(of_good)
    above_mixed = 1 - np.searchsorted(of_mixed, cuts) / len(of_mixed)
    chance = np.sqrt(above_mixed / len(of_mixed)) + np.sqrt(above_good / len(of_good))
    best = np.argmin((above_mixed + chance) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def _descend(slope, width: int) -> np.ndarray:
    """Weights after ``STEPS`` steps of gradient descent with adaptive rates (Adam) and a little decay."""
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        now = slope(weights) + DECAY * weights
        first, second = 0.9 * first + 0.1 * now, 0.999 * second + 0.001 * now * now
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = SAMPLE) -> QualityModel:
    """Fit a model on ``docs`` whose good texts ``labels`` (``doc_id, quality``) marks with 1.

    ``learn_from`` restricts both tables by ``doc_id``. The positives and the
    unlabelled texts are samples of at most ``sample`` documents each, taken by
    the hash of their ids.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    docs = documents_of(docs).filter(learn_from)
    labels = labels.select("doc_id", "quality").filter(learn_from)

    def chosen(ids: DataFrame) -> pd.DataFrame:
        ids = ids.select("doc_id").filter("doc_id is not null").distinct()
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        return docs.join(ids, "doc_id", "left_semi").select(counts_of("text").alias("c")).select("c.*").toPandas()

    return fit(chosen(labels.filter("quality = 1")), chosen(docs))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The model's score of a text column; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)))

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``."""
    return documents_of(docs).select("doc_id", quality_score("text", model).alias("score"))


def drop_poor(docs: DataFrame, model: QualityModel, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``reject_below``."""
    score = new_name(docs, "score")
    return docs.withColumn(score, quality_score(docs["text"], model)).filter(F.col(score) >= reject_below).drop(score)
