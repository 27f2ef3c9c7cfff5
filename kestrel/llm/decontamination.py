"""Finding benchmark items inside documents.

A document is compared with each item by windows of the item's length. Windows and items
have SimHash fingerprints of their word shingles, and tables over blocks of the fingerprint
find every item within the radius of a window: where at most r bits differ, one of r + 1
blocks is equal. The items found are verified by the exact weighted Jaccard similarity of
their shingles. Windows that share no shingle with any item are passed over, as their
similarity is 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.hashing import as_bytes, distinct, gram_hashes, span_hashes, word_spans, BYTE_VALUES

MATCH = "array<struct<item_id: {0}, start: int, words: int, similarity: double>>"
TABLE_BITS = 20


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in lower case; fewer words make one run."""
    raw = as_bytes((text or "").lower())
    starts, ends = word_spans(raw)
    words = span_hashes(BYTE_VALUES[raw], starts, ends)
    return gram_hashes(words, min(size, max(1, len(words))))


def fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """The SimHash of every window of ``width`` consecutive shingles."""
    bits = np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(grams) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each weighted by how often it occurs."""
    both, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[:len(a)], minlength=len(both))
    y = np.bincount(place[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class BlockIndex:
    """Tables from each block of a fingerprint's bits to the fingerprints that have it."""

    def __init__(self, prints: np.ndarray, radius: int):
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.prints, self.radius, self.tables = prints, radius, []
        for low, high in zip(edges[:-1], edges[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            values = (prints >> shift) & mask
            order = np.argsort(values, kind="stable")
            self.tables.append((shift, mask, order, np.searchsorted(values[order], np.arange(int(mask) + 2))))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, print) that differ in at most ``radius`` bits, each once."""
        pairs = []
        for shift, mask, order, bounds in self.tables:
            value = ((queries >> shift) & mask).astype(np.int64)
            size = bounds[value + 1] - bounds[value]
            query = np.repeat(np.arange(len(queries)), size)
            place = np.arange(len(query)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[value], size)
            pairs.append(query * len(self.prints) + order[place])
        found = distinct(np.concatenate(pairs))
        query, item = found // len(self.prints), found % len(self.prints)
        near = np.bitwise_count(queries[query] ^ self.prints[item]) <= self.radius
        return query[near], item[near]


class ItemMatcher:
    """Benchmark items by their length, ready to be looked for in texts."""

    def __init__(self, ids: list, texts: list[str], size: int, radius: int, threshold: float):
        self.size, self.threshold = size, threshold
        bags = [(i, shingles(text, size), len(text.encode().split())) for i, text in zip(ids, texts)]
        bags = [bag for bag in bags if bag[2]]
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.groups = {}
        owners: dict[int, set[int]] = {}
        for words in {bag[2] for bag in bags}:
            group = [bag for bag in bags if bag[2] == words]
            prints = np.concatenate([fingerprints(grams, len(grams)) for _, grams, _ in group])
            self.groups[words] = [x[0] for x in group], [x[1] for x in group], BlockIndex(prints, radius)
            for _, grams, _ in group:
                self.known[grams >> np.uint64(64 - TABLE_BITS)] = True
                for gram in grams.tolist():
                    owners.setdefault(gram, set()).add(words)
        self.owners = owners
        self.short = [words for words in self.groups if words < size]

    def find(self, text: str | None) -> list[tuple]:
        """(item, first word, words, similarity) of the best window for each item in the text."""
        found = []
        for size in {self.size, *self.short}:
            grams = shingles(text, size)
            hits = np.flatnonzero(self.known[grams >> np.uint64(64 - TABLE_BITS)])
            hits = [(i, self.owners.get(g)) for i, g in zip(hits.tolist(), grams[hits].tolist())]
            places: dict[int, list[int]] = {}
            for i, lengths in hits:
                for words in lengths or ():
                    if min(words, self.size) == size:
                        places.setdefault(words, []).append(i)
            for words, at in places.items():
                found += self._best_windows(grams, words, words - size + 1, np.array(at))
        return found

    def _best_windows(self, grams: np.ndarray, words: int, width: int, hits: np.ndarray) -> list[tuple]:
        ids, bags, index = self.groups[words]
        width = min(width, len(grams))
        near = np.zeros(len(grams) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(hits - width + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(near[:-1])[:len(grams) - width + 1])
        best: dict[int, tuple] = {}
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            windows = fingerprints(grams[run[0]:run[-1] + width], width)
            for window, item in zip(*map(np.ndarray.tolist, index.within(windows))):
                start = int(run[0]) + window
                similarity = weighted_similarity(grams[start:start + width], bags[item])
                if similarity >= self.threshold and similarity > best.get(item, (0, 0, 0, 0.0))[3]:
                    best[item] = ids[item], start, words, similarity
        return list(best.values())


def benchmark_matches(text: str | Column, benchmark: DataFrame, id_col: str = "item_id",
                      text_col: str = "text", shingle: int = 5, radius: int = 16,
                      threshold: float = 0.8, items_per_block: int = 20_000) -> Column:
    """Array of the benchmark items that each text contains, with place and similarity.

    Null and empty texts and items match nothing; repeated items are reported as often as they
    occur. The benchmark is sent to the tasks in blocks of about ``items_per_block`` items.
    """
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    blocks = -(-items.count() // items_per_block) or 1
    schema = MATCH.format(benchmark.schema[id_col].dataType.simpleString())

    def matches(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").toPandas()
        ids = [None if pd.isna(x) else x for x in rows["id"].astype(object)]
        matcher = ItemMatcher(ids, rows["text"].tolist(), shingle, radius, threshold)

        @F.pandas_udf(schema)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "start", "words", "similarity"), x)) for x in matcher.find(t)]
                              for t in texts], dtype=object)

        return find.asNondeterministic()(text)

    return F.concat(*[matches(block) for block in range(blocks)])
