"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a linear softmax
over that average names the language. Both are trained together by stochastic gradient
descent on a bounded sample. Held-back rows of the sample set the softmax temperature and
the score below which a prediction counts as unsure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.hashing import BYTE_VALUES, MULTIPLIER, as_bytes
from kestrel.llm.sampling import bounded_sample

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def subwords(text: str, buckets: int) -> np.ndarray:
    """The bucket of every run of 2, 3 and 4 bytes of the lower-cased text; ``buckets`` is a power of two."""
    values = BYTE_VALUES[as_bytes(f" {text.lower()} ")]
    found = []
    rolling = values
    for size in range(2, max(GRAM_SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(MULTIPLIER) + values[size - 1:]
        if size in GRAM_SIZES:
            found.append((rolling * SPREAD >> np.uint64(65 - buckets.bit_length())).astype(np.int32))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``table`` holds, for each subword bucket, its embedding times the softmax weights.

    As averaging and the softmax's input are linear, that product is all a prediction needs.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    accept_from: float

    def logits(self, text: str) -> np.ndarray:
        return self.table.take(subwords(text, len(self.table)), axis=0).mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.accept_from)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], buckets: int = 1 << 16, size: int = 16,
          epochs: int = 5, rate: float = 0.5, precision: float = 0.99) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows, calibrate on the rest."""
    languages = sorted(set(labels))
    if not languages:
        raise ValueError("language training needs at least one labelled text with a letter")
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(11)
    embed = rng.normal(0, 1 / size, (buckets, size)).astype(np.float32)
    weights = np.zeros((size, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    order = rng.permutation(len(texts))
    held, fit = order[: len(order) // 5], order[len(order) // 5:]
    bags = {}
    for i in fit:
        ids, counts = np.unique(subwords(texts[i], buckets), return_counts=True)
        bags[i] = ids, (counts / counts.sum()).astype(np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fit):
            ids, share = bags[i]
            average = share @ embed[ids]
            error = softmax(average @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= step * error
            embed[ids] -= step * size * np.outer(share, back)
    model = LanguageModel(languages, embed @ weights, bias, 1.0, 0.0)
    if len(held):
        logits = np.array([model.logits(texts[i]) for i in held])
        calibrate(model, logits, target[held], precision)
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, target: np.ndarray, precision: float) -> None:
    """Choose the temperature of least log loss, then the lowest score that keeps ``precision``."""
    rows = np.arange(len(target))
    loss = {t: -np.log(softmax(logits / t)[rows, target] + 1e-12).mean()
            for t in np.geomspace(0.05, 20, 40)}
    model.temperature = float(min(loss, key=loss.get))
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum(p.argmax(axis=1)[order] == target[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    model.accept_from = float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "lang", max_rows: int = 6000) -> LanguageModel:
    """Train on at most ``max_rows`` rows that have a letter in their text and a label."""
    rows = labelled.select(key, text, label).where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = bounded_sample(rows, key, max_rows).select(text, label).toPandas()
    sample = sample[[any(map(str.isalpha, x)) for x in sample[text]]]
    return train(sample[text].tolist(), sample[label].tolist())


def language_column(model: LanguageModel, text: str | Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (its probability) and ``accepted`` for each text.

    A text that is null, empty or without a letter gets ``und``, score 0, not accepted.
    ``accepted`` is false where the score is too low to be trusted; the best language is
    still named.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts],
                            columns=["lang_pred", "score", "accepted"])

    return predict.asNondeterministic()(text)
