"""Text quality scores by naive Bayes support vectors.

A text is the set of its n-grams: single words, runs of one to three word shapes (case,
digits and punctuation, repeats collapsed) and how much of the text repeats itself. Each
indicator is scaled by the log-count ratio of its n-gram between the classes, and a linear
hinge-loss model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.calibration import fit_logistic, sigmoid
from kestrel.llm.hashing import (BYTE_VALUES, as_bytes, distinct, gram_hashes, mix, span_hashes,
                                  word_spans)
from kestrel.llm.sampling import bounded_sample

BITS = 20


def _shape_classes() -> np.ndarray:
    """Lower-case, upper-case, digit and non-ASCII bytes as one class each, others as themselves."""
    classes = np.arange(256, dtype=np.uint8)
    classes[ord("a"):ord("z") + 1] = ord("a")
    classes[ord("A"):ord("Z") + 1] = ord("A")
    classes[ord("0"):ord("9") + 1] = ord("0")
    classes[128:] = ord("a")
    return classes


SHAPES = _shape_classes()


def shape_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word of its shape: runs of the same class count once or as 'several'."""
    shape = SHAPES[raw]
    same = np.zeros(len(shape), dtype=np.int64)
    same[1:] = shape[1:] == shape[:-1]
    keep = same == 0
    keep[2:] |= (same[1:-1] == 0) & (same[2:] == 1)
    place = np.concatenate([[0], np.cumsum(keep)])
    return span_hashes(BYTE_VALUES[shape[keep]], place[starts], place[ends])


def features(text: str | None) -> np.ndarray:
    """The distinct n-grams of a whole text as sorted bucket numbers."""
    raw = as_bytes(text)
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.zeros(0, dtype=np.int32)
    words = span_hashes(BYTE_VALUES[raw], starts, ends)
    shapes = shape_hashes(raw, starts, ends)
    grams = [words, *(gram_hashes(shapes, n) + np.uint64(n) for n in (1, 2, 3))]
    triples = gram_hashes(words, 3)
    if len(triples):
        repeated = 10 * (len(triples) - len(distinct(triples))) // len(triples)
        grams.append(mix(np.arange(1, repeated + 1, dtype=np.uint64)))
    return distinct((np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.bias

    def predict(self, text: str | None) -> float:
        return float(sigmoid(self.slope * self.margin(features(text)) + self.offset))


def hinge_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int,
                  cost: float, epochs: int) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model, one dual variable at a time.

    The last weight is the bias, a constant feature of value 1.
    """
    weights = np.zeros(size + 1)
    dual = np.zeros(len(rows))
    curvature = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]] + weights[-1]) - 1
            new = min(max(dual[i] - gradient / curvature[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-4 * cost:
            break
    return weights


def train(bags: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20) -> QualityModel:
    """Fit on four fifths of the examples and calibrate the margins on the rest."""
    size = 1 << BITS
    if not len(bags) or labels.min() == labels.max():
        rate = (labels.sum() + 1) / (len(bags) + 2)
        return QualityModel(np.zeros(size, np.float32), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    held = np.arange(len(bags)) % 5 == 0
    if len(set(labels[~held])) < 2:
        held[:] = False

    def total(label: int) -> np.ndarray:
        chosen = [bags[i] for i in np.flatnonzero(~held & (labels == label))]
        return 1.0 + np.bincount(np.concatenate(chosen), minlength=size)

    good, bad = total(1), total(0)
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    fit = np.flatnonzero(~held)
    values = [ratio[bags[i]] / max(1.0, len(bags[i])) ** 0.5 for i in fit]
    weights = hinge_descent([bags[i] for i in fit], values, np.where(labels[fit] == 1, 1.0, -1.0),
                            size, cost, epochs)
    model = QualityModel((weights[:-1] * ratio).astype(np.float32), float(weights[-1]), 1.0, 0.0)
    judged = np.flatnonzero(held) if held.any() else fit
    model.slope, model.offset = fit_logistic(np.array([model.margin(bags[i]) for i in judged]),
                                             labels[judged])
    return model


def fit_quality_model(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", max_rows: int = 5000) -> QualityModel:
    """Train on at most ``max_rows`` labelled rows; only their n-gram buckets reach the driver."""

    @F.pandas_udf("array<int>")
    def bag(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x) for x in texts])

    rows = labelled.select(key, text, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sample = (bounded_sample(rows, key, max_rows)
              .select(F.col(key).alias("id"), F.col(label).alias("label"), bag(text).alias("bag"))
              .toPandas().sort_values("id"))
    return train([np.asarray(x, np.int32) for x in sample["bag"]], sample["label"].to_numpy(np.float64))


def quality_column(model: QualityModel, text: str | Column) -> Column:
    """Probability that each text is of good quality; null and empty texts are scored as having no n-gram."""

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series([model.predict(x) for x in texts], dtype="float64")

    return predict.asNondeterministic()(text)
