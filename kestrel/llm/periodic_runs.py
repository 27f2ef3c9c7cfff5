"""Stretches of a text that repeat themselves: the same phrase over and over.

A run is a stretch of words with a smallest period, at least three periods long, that no
neighbouring word continues. Its words equal those one period later over a guaranteed length,
so a gram of that length occurs twice, one period apart. Such pairs of occurrences are the
seeds: each lies on the diagonal of its lag and is extended along it to the whole stretch.
How far each lag has been covered is kept in a table, so no stretch is extended twice.

Lags are taken in classes that double, each with the longest gram its runs guarantee. Short
grams would pair every two repetitions of a phrase; with long ones each word starts few pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.hashing import distinct, gram_hashes, word_hashes

MIN_REPEATS = 3


def seed_pairs(grams: np.ndarray, gram: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``least`` to ``most`` and places where equal grams lie that far apart, by lag, then place.

    ``grams`` are the hashes of all runs of ``gram`` words; ``most`` is at most ``gram``. If a gram comes again after d words, it has period d, and so has
    any run around it whose own period is over d and at most gram - d. Such lags are left out: of
    the later occurrences only the next and those more than gram - d away can start a run.
    """
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    rank = np.arange(len(order))
    last = np.searchsorted(grams, grams, side="right") - 1
    following = np.minimum(rank + 1, last)
    gap = order[following] - order
    again = gap > 0
    rank, last, following, gap = rank[again], last[again], following[again], gap[again]
    # One number orders all occurrences by gram, then place, so distances can be searched for.
    key = np.cumsum(np.append(0, grams[1:] != grams[:-1])) * 2 * (len(order) + gram) + order
    far = np.searchsorted(key, key[rank] + np.maximum(np.maximum(least, gram - gap + 1), gap + 1))
    places, lags = [order[rank]], [gap]
    while len(rank):
        inside = far <= last
        rank, last, far = rank[inside], last[inside], far[inside]
        lag = order[far] - order[rank]
        inside = lag <= most
        rank, last, far = rank[inside], last[inside], far[inside]
        places.append(order[rank])
        lags.append(lag[inside])
        far = far + 1
    place, lag = np.concatenate(places), np.concatenate(lags)
    wanted = (lag >= least) & (lag <= most)
    place, lag = place[wanted], lag[wanted]
    order = np.lexsort((place, lag))
    return lag[order], place[order]


def matching_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays agree, read in blocks that double."""
    size, done, block = min(len(a), len(b)), 0, 64
    while done < size:
        differ = np.flatnonzero(a[done:min(done + block, size)] != b[done:min(done + block, size)])
        if len(differ):
            return done + int(differ[0])
        done, block = done + block, 2 * block
    return size


def find_runs(words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``min_words`` or more of the given word hashes."""
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    # Runs of lag q match over min_words - q words or two periods, whichever is more.
    gram = -(-2 * min_words // MIN_REPEATS)
    least, most = 1, gram
    while least * MIN_REPEATS <= n and gram < n:
        grams = gram_hashes(words, gram)
        if len(distinct(grams)) == len(grams):
            break  # runs of longer periods would repeat a gram of this length too
        lags, places = seed_pairs(grams, gram, least, min(most, n // MIN_REPEATS))
        new = np.append(True, (lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + 1))[:len(lags)]
        covered: dict[int, int] = {}
        for lag, place in zip(lags[new].tolist(), places[new].tolist()):
            if place < covered.get(lag, 0):
                continue
            start = place - matching_length(words[:place][::-1], words[lag:lag + place][::-1])
            end = place + lag + matching_length(words[place:], words[place + lag:])
            covered[lag] = end - lag
            if end - start >= max(min_words, MIN_REPEATS * lag):
                # A stretch also matches at multiples of its smallest period.
                found[start, end] = min(lag, found.get((start, end), lag))
        least, gram = most + 1, 2 * most
        most = gram
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by spaces, with only the first period of every run."""
    words = text.encode().split()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)).decode()


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 24) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) in words, and ``collapsed``.

    Words are separated by white space and counted from 0. A run has at least ``min_words`` words
    and three times its period. ``collapsed`` has all words but those after the first period of a
    run, joined by one space. Null, empty and blank texts have no runs and an empty ``collapsed``.
    Rows are worked on one by one, so repeated rows are no matter. Columns of these names are
    replaced.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        runs = [find_runs(word_hashes(text), min_words) for text in texts]
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs],
                             "collapsed": [collapse(text or "", rs) for text, rs in zip(texts, runs)]})

    kept = [x for x in docs.columns if x not in ("runs", "collapsed")]
    return docs.select(*kept, find(text_col).alias("_found")).select(*kept, "_found.runs", "_found.collapsed")


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the most repeated one, and digests of all.

    The most repeated run has the greatest length / period, the first of equals; its columns are
    null where there is none. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    strongest = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        id_col, "collapsed", F.size("runs").cast("long").alias("n_runs"), F.array_join(line, "").alias("lines"),
        F.when(F.size("runs") > 0, strongest).alias("run")).select(
        id_col, "n_runs", "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
