"""Removing long passages that an earlier document already has.

A passage goes if every window of ``min_words`` consecutive words that covers it also occurs
in a document with a smaller id. Each window is assigned to an anchor, the word run of
smallest hash within it, so equal windows share their anchor; the windows next to each other
that share one make a passage. Passages that are equal as a whole are settled by their first
document. The different ones of an anchor are taken in document order: each is streamed
through the suffix automaton of the earlier ones, whose matching statistics tell which
windows are repeats, and then added to it. Anchors with very many different passages are
split further, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.hashing import BYTE_VALUES, as_bytes, gram_hashes, span_hashes, word_spans
from kestrel.session import shared_dir

ANCHOR_WORDS = 8
CROWDED = 2000
PASSAGE = "anchor long, passage long, first int, windows int"


class SuffixAutomaton:
    """All word runs of the passages added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly what ``state`` followed by ``word`` spells."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, how many words up to it are a run of the passages, at most."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append(length)
        return found


def anchored_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, the first window and how many there are."""
    if len(words) < min_words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    size = min(ANCHOR_WORDS, min_words)
    grams = gram_hashes(words, size)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min_words - size + 1)
    place = windows.argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return grams[place[first]].view(np.int64), first, np.diff(np.append(first, len(place)))


def _spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = as_bytes(text)
    starts, ends = word_spans(raw)
    return starts, ends, span_hashes(BYTE_VALUES[raw], starts, ends)


def document_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Every passage of a document: its anchor, a hash of its words, first window and windows."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = _spans(text)[2]
                anchors, first, count = anchored_runs(words, min_words)
                found.append((anchors, span_hashes(words, first, first + count + min_words - 1).view(np.int64),
                              first, count))
            size = [len(x[0]) for x in found]
            columns = [np.concatenate(x) for x in zip(*found)] or [[]] * 4
            yield pd.DataFrame(dict(zip(("anchor", "passage", "first", "windows"), columns))
                               | {x: np.repeat(batch[x].to_numpy(), size) for x in ("doc_id", "row")})

    return docs.mapInPandas(emit, f"{PASSAGE}, doc_id long, row long")


def passage_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """The words of the passages in the array ``wanted``.

    Where ``crowded`` is set, the passage comes as its single windows instead, each with a hash
    as its anchor and without text.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, row, text, wanted in zip(batch["doc_id"], batch["row"], batch["text"], batch["wanted"]):
                starts, ends, words = _spans(text)
                raw, windows = text.encode(), None
                for x in wanted:
                    a, end = x["first"], x["first"] + x["windows"]
                    if x["crowded"]:
                        windows = gram_hashes(words, min_words).view(np.int64) if windows is None else windows
                        rows += [(w, doc, row, i, None) for i, w in enumerate(windows[a:end].tolist(), a)]
                    else:
                        rows.append((x["anchor"], doc, row, a, raw[starts[a]:ends[end + min_words - 2]]))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "row", "first", "text"])

    return docs.mapInPandas(emit, "anchor long, doc_id long, row long, first int, text binary")


def repeated_windows(passages: DataFrame, min_words: int) -> DataFrame:
    """Word ranges (first, end) of each row whose windows occur in a document with a smaller id."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, doc, automaton = None, None, SuffixAutomaton()
        waiting: list[list[bytes]] = []
        for batch in batches:
            out = []
            for new_anchor, new_doc, row, first, passage in batch.itertuples(index=False):
                if new_anchor != anchor:
                    automaton, waiting = SuffixAutomaton(), []
                elif new_doc != doc:
                    for words in waiting:
                        automaton.add(words)
                    waiting = []
                anchor, doc = new_anchor, new_doc
                words = passage.split()
                ends = [i for i, n in enumerate(automaton.matches(words), first + 1) if n >= min_words]
                out += [(row, end - min_words, end) for end in ends]
                if len(ends) <= len(words) - min_words:
                    waiting.append(words)
            yield pd.DataFrame(out, columns=["row", "first", "end"])

    return (passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInPandas(match, "row long, first int, end int"))


def dedupe_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without the repeated passages, ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space and compared as they are. Windows are judged on
    the input, so a passage goes even if its earlier copy goes too. Null texts stay null and
    have no words. Rows with the same id are no repeats of each other; rows with a null id
    stay whole.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    usable = rows.where("doc_id is not null and text is not null")
    passages = document_passages(usable, min_words).checkpoint()
    shared = (passages.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    live = passages.join(shared, "anchor").checkpoint()
    holders = live.groupBy("anchor", "passage").agg(F.min("doc_id").alias("holder"))
    held = live.join(holders, ["anchor", "passage"])
    whole = held.where("doc_id > holder").select("row", "first", (F.col("first") + F.col("windows") + min_words - 1).alias("end"))
    kinds = holders.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWDED).alias("crowded"))
    wanted = (held.where("doc_id = holder").join(kinds, "anchor").groupBy("row")
              .agg(F.collect_set(F.struct("anchor", "first", "windows", "crowded")).alias("wanted")))
    texts = passage_texts(usable.join(wanted, "row").select("doc_id", "row", "text", "wanted"), min_words).checkpoint()
    windows = texts.where("text is null")
    earliest = windows.groupBy("anchor").agg(F.min("doc_id").alias("holder"))
    single = (windows.join(earliest, "anchor").where("doc_id > holder")
              .select("row", "first", (F.col("first") + min_words).alias("end")))
    ranges = (repeated_windows(texts.where("text is not null"), min_words).union(whole).union(single)
              .groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("ranges")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, repeated in zip(batch["text"], batch["ranges"]):
                starts, _ = word_spans(as_bytes(text))
                n_words.append(len(starts))
                if repeated is None or not len(repeated):
                    texts.append(text)
                    n_removed.append(0)
                    continue
                depth = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(depth, [x["first"] for x in repeated], 1)
                np.add.at(depth, [x["end"] for x in repeated], -1)
                gone = np.cumsum(depth[:-1]) > 0
                raw, bounds = text.encode(), [*starts.tolist(), len(text.encode())]
                edges = np.flatnonzero(np.diff(np.concatenate([[1], gone, [1]]).astype(np.int8)))
                texts.append((raw[:bounds[0]] + b"".join(
                    raw[bounds[a]:bounds[b]] for a, b in zip(edges[::2], edges[1::2]))).decode())
                n_removed.append(int(gone.sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": n_words, "n_removed": n_removed})

    return (rows.join(ranges, "row", "left").select("doc_id", "text", "ranges")
            .mapInPandas(cut, "doc_id long, text string, n_words long, n_removed long"))
