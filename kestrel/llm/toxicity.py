"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all terms: whole words,
and overlapping runs of characters, which catch endings and reach every part of a text in
scripts without spaces. A term weighs more the better it tells the labels apart. An upper bound
of every cosine, from one matrix product, tells which examples need not be compared.
"""

from __future__ import annotations

import pickle
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.calibration import fit_logistic, sigmoid
from kestrel.llm.hashing import BYTE_VALUES, as_bytes, distinct, span_hashes
from kestrel.llm.sampling import bounded_sample

RUN = 4
SINGLE, SHARED = 3072, 2048
MORE = 5
ROUNDING = 1e-4
QUERIES = 512
BLOCK = 500
SEPARATORS = np.zeros(sys.maxunicode + 1, dtype=bool)
SEPARATORS[:1 << 16] = [unicodedata.category(chr(x))[0] in "PSZC" for x in range(1 << 16)]


def spaced(text: str) -> str:
    """The text in lower case between two spaces, each run of separators in it a single space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    gap = SEPARATORS[codes]
    keep = np.append(True, ~(gap[1:] & gap[:-1]))
    return np.where(gap, np.uint32(0x20), codes)[keep].tobytes().decode("utf-32-le")


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of a text, sorted, and how often each occurs.

    Terms are the words and all runs of four characters; for characters of three or more bytes,
    which scripts without spaces have, also all pairs.
    """
    plain = spaced(text or "")
    if plain == " ":
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    raw = as_bytes(plain)
    letters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    spaces = np.flatnonzero(raw == 0x20)
    wide = raw[letters[:-1]] >= 0xE0
    pairs = np.flatnonzero(wide[1:] & wide[:-1])
    starts = np.concatenate([spaces[:-1], letters[:-RUN], letters[pairs]])
    ends = np.concatenate([spaces[1:] + 1, letters[RUN:], letters[pairs + 2]])
    return np.unique(span_hashes(BYTE_VALUES[raw], starts, ends), return_counts=True)


class ExampleIndex:
    """Finds the unit vectors of largest cosine. The search tables are built when first used.

    Every term belongs to a group: the terms of most weight have one each, all others share the
    rest. No weight is negative, so the products of two vectors' lengths within each group add up
    to at least their cosine. Only rows that come high enough by this bound are compared term by term.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.n_terms = n_terms
        self.first = np.cumsum([0] + [len(t) for t, _ in vectors])
        self.terms = np.concatenate([t for t, _ in vectors] or [[]]).astype(np.int32)
        self.weights = np.concatenate([w for _, w in vectors] or [[]]).astype(np.float32)

    @classmethod
    def of_arrays(cls, first: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> ExampleIndex:
        """An index of the vectors that lie one after the other in two arrays, which are not copied."""
        index = cls([], n_terms)
        index.first, index.terms, index.weights = first, terms, weights
        return index

    def vector(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[row], self.first[row + 1])
        return self.terms[part], self.weights[part]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's group, and the length of every vector within every group, a row for each vector.

        The lengths take half the memory as 16-bit numbers, rounded up, so that they still bound the cosines.
        """
        n = len(self.first) - 1
        total = np.zeros(self.n_terms)
        for terms, weights in map(self.vector, range(n)):
            total[terms] += weights.astype(np.float64) ** 2
        heaviest = np.argsort(-total, kind="stable")
        group = np.empty(self.n_terms, dtype=np.int32)
        group[heaviest] = np.where(np.arange(self.n_terms) < SINGLE, np.arange(self.n_terms),
                                   SINGLE + np.arange(self.n_terms) % SHARED)
        lengths = np.zeros((n, SINGLE + SHARED), dtype=np.float16)
        for row in range(n):
            lengths[row] = self.group_lengths(group, *self.vector(row)) * (1 + 2**-10)
        return group, lengths

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """For queries given by their lengths within the groups, an upper bound of the cosine with every row."""
        lengths = self.tables[1]
        out = np.empty((len(asked), len(lengths)), dtype=np.float32)
        for start in range(0, len(lengths), BLOCK):
            out[:, start:start + BLOCK] = asked @ lengths[start:start + BLOCK].astype(np.float32).T
        return out

    @staticmethod
    def group_lengths(group: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.sqrt(np.bincount(group[terms], weights.astype(np.float64) ** 2, SINGLE + SHARED))

    def cosines(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact cosines of some rows with a query that has a weight for every term."""
        return np.array([query.take(self.terms[a:b]) @ self.weights[a:b].astype(np.float64)
                         for a, b in zip(self.first[rows].tolist(), self.first[rows + 1].tolist())])

    def nearest_to_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the k rows of largest cosine above 0 and their cosines, largest first."""
        group = self.tables[0]
        asked = np.zeros((len(queries), SINGLE + SHARED), dtype=np.float32)
        for i, query in enumerate(queries):
            asked[i] = self.group_lengths(group, *query)
        full = np.zeros(self.n_terms)
        out = []
        for bound, (terms, own) in zip(self.bounds(asked), queries):
            full[terms] = own
            # Of some promising rows, the k-th largest cosine is one that all of the k nearest reach.
            tried = np.argpartition(bound, -k - MORE)[-k - MORE:] if len(bound) > k + MORE else np.arange(len(bound))
            found = self.cosines(full, tried)
            least = np.partition(found, -k)[-k] if len(found) > k else 0.0
            bound[tried] = 0
            close = np.flatnonzero((bound > 0) & (bound >= least - ROUNDING))
            rows, exact = np.append(tried, close), np.append(found, self.cosines(full, close))
            full[terms] = 0
            top = np.lexsort((rows, -exact))[:k]
            top = top[exact[top] > 0]
            out.append((rows[top], exact[top]))
        return out

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self.nearest_to_each([(terms, weights)], k)[0]


@dataclass
class ToxicityModel:
    """Labelled examples and how their votes become a probability.

    ``terms`` and ``counts`` list the terms of all examples one after the other, ``sizes`` how many
    each has. They pack far smaller than weights, so only they travel.
    """

    vocabulary: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    base_rate: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    k: int = 15

    def __getstate__(self) -> dict:
        steps = np.diff(self.terms, prepend=np.int32(0))
        return {**{x: y for x, y in self.__dict__.items() if x != "index"},
                "terms": zlib.compress(steps, 1), "counts": zlib.compress(self.counts, 1)}

    def __setstate__(self, state: dict) -> None:
        steps, counts = (zlib.decompress(state[x]) for x in ("terms", "counts"))
        self.__dict__.update(state, terms=np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int32),
                             counts=np.frombuffer(counts, np.uint32))

    @cached_property
    def index(self) -> ExampleIndex:
        first = np.append(0, np.cumsum(self.sizes))
        weights = np.empty(len(self.terms), dtype=np.float32)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            weights[a:b] = self.weights(self.terms[a:b], self.counts[a:b])
        return ExampleIndex.of_arrays(first, self.terms, weights, len(self.vocabulary))

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weight[terms]
        return weights / (np.linalg.norm(weights) or 1.0)

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.vocabulary, found), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[place] == found if len(self.vocabulary) else np.zeros(len(found), bool)
        return place[known], self.weights(place[known], counts[known])

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of label 1 among the neighbours, each weighted by its closeness."""
        return float(cosines @ self.labels[rows] / cosines.sum())

    def predict(self, texts: list[str | None]) -> list[tuple[float, list[int], list[float]]]:
        out = []
        for start in range(0, len(texts), QUERIES):
            vectors = [self.vector(*text_terms(x)) for x in texts[start:start + QUERIES]]
            for rows, cosines in self.index.nearest_to_each(vectors, self.k):
                score = float(sigmoid(self.slope * self.vote(rows, cosines) + self.offset)) if len(rows) else self.base_rate
                out.append((score, self.ids[rows].tolist(), cosines.tolist()))
        return out


def train(ids: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> ToxicityModel:
    """Weigh all terms, index the examples and calibrate the votes, each example left out in turn.

    A term's inverse document frequency is raised by its chi-squared statistic, which favours
    neither label, however rare one is.
    """
    n = len(labels)
    sizes = np.array([len(t) for t, _ in bags], dtype=np.int64)
    terms = np.zeros(0, np.uint64)
    for start in range(0, n, BLOCK):  # all bags at once would take several times the memory
        terms = distinct(np.concatenate([terms, *(t for t, _ in bags[start:start + BLOCK])]))
    places, counts = np.empty(sizes.sum(), np.int32), np.empty(sizes.sum(), np.uint32)
    df, ones = np.zeros(len(terms), np.int64), np.zeros(len(terms))
    for end, (found, times), label in zip(np.cumsum(sizes).tolist(), bags, labels):
        place = np.searchsorted(terms, found)
        places[end - len(found):end], counts[end - len(found):end] = place, times
        df[place] += 1
        ones[place] += label
    rate = labels.mean() if n else 0.0
    spread = df * rate * (1 - rate) * (1 - df / max(n, 1))
    chi2 = np.divide((ones - df * rate) ** 2, spread, out=np.zeros(len(terms)), where=spread > 0)
    model = ToxicityModel(terms, (1 + np.log(max(n, 1) / df)) * (1 + chi2), ids, labels, sizes, places, counts)
    silent = sizes == 0
    model.base_rate = float((labels[silent].sum() + rate) / (silent.sum() + 1))
    votes, truth = [], []
    for start in range(0, n, QUERIES):
        queries = [model.index.vector(i) for i in range(start, min(start + QUERIES, n))]
        for i, (rows, cosines) in enumerate(model.index.nearest_to_each(queries, model.k + 1), start):
            others = rows != i
            if others.any():
                votes.append(model.vote(rows[others], cosines[others]))
                truth.append(labels[i])
    vars(model).pop("index", None)  # it does not travel
    model.slope, model.offset = fit_logistic(np.array(votes), np.array(truth))
    return model


def fit_toxicity_model(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", max_rows: int = 5000) -> bytes:
    """A packed model of at most ``max_rows`` labelled rows. One task trains it; the driver only passes it on."""

    @F.pandas_udf("terms binary, counts binary")
    def bag(texts: pd.Series) -> pd.DataFrame:
        found = [text_terms(x) for x in texts]
        return pd.DataFrame({"terms": [t.tobytes() for t, _ in found],
                             "counts": [c.astype(np.uint32).tobytes() for _, c in found]})

    rows = labelled.select(key, text, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sample = (bounded_sample(rows, key, max_rows)
              .select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"), bag(text).alias("bag"))
              .select("id", "label", "bag.terms", "bag.counts"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        bags = [(np.frombuffer(t, np.uint64), np.frombuffer(c, np.uint32)) for t, c in zip(rows["terms"], rows["counts"])]
        return pd.DataFrame({"model": [pickle.dumps(train(rows["id"].to_numpy(), bags, rows["label"].to_numpy()))]})

    found = sample.groupBy().applyInPandas(fit, "model binary").first()
    return bytes(found["model"]) if found else pickle.dumps(train(np.zeros(0, np.int64), [], np.zeros(0)))


def unpacked(packed: bytes) -> ToxicityModel:
    """The model, unpacked and indexed."""
    model = pickle.loads(packed)
    index = model.index
    model.counts = np.zeros(0, dtype=np.uint32)  # the index has weights in their place
    index.tables  # built now, when there is room
    return model


def toxicity_column(model: bytes, text: str | Column) -> Column:
    """Struct of ``score`` and its evidence: the nearest examples' ids and their cosines.

    A text that shares no term with any example, which includes null and empty ones, has no
    neighbours and gets the share of toxic examples among such texts.
    """
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.pandas_udf("score double, neighbours array<long>, cosines array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Python processes outlive their tasks, so the model goes when its task ends.
        model = None
        for texts in batches:
            model = model or unpacked(shared.value)
            yield pd.DataFrame(model.predict(texts.tolist()), columns=["score", "neighbours", "cosines"])

    return predict.asNondeterministic()(text)
