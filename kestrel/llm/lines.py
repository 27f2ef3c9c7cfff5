"""Removing repeated and nearly repeated lines across a corpus.

An exact set-similarity join over the words of each line. Words are ordered by how rare
they are in the whole corpus, and two lines as similar as asked share one of their first,
rarest words. Lines meet on those words; length and position in the order rule out most
pairs, and the Jaccard similarity of the rest is computed from their whole word sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import unused_name
from kestrel.llm.hashing import BYTE_VALUES, SPACES, distinct, mix, span_hashes, word_spans
from kestrel.operators.ordering import global_ordinal
from kestrel.session import new_output_dir, remove_output_dir

COUNT_BITS = 18
WORD_BITS, RARITY_BITS, BLOCK_LINE_BITS = 32, 5, 27
LINE_BITS = 27
TEXT_BLOCK = 1 << 20
SEEN_SETS = 1 << 20
PAIR_BLOCK = 1 << 16
COUNT_SLICES = 64
FILTER_BITS = 22
PARTNERS = 4
SKETCH = ["sketch0", "sketch1", "sketch2"]


class LineSets:
    """The distinct word hashes of every line of some texts that has ``min_words`` words.

    ``tokens`` holds the lines' sets one after the other; ``first`` says where each starts and
    ``size`` how long it is. ``sets`` is a hash of each set, ``doc`` and ``number`` are the text
    and the line within it (from 0).
    """

    def __init__(self, texts: list[str | None], min_words: int):
        data = [(text or "").encode() for text in texts]
        raw = np.frombuffer(b"\n".join(data), dtype=np.uint8)
        starts, ends = word_spans(raw, SPACES)
        tokens = span_hashes(BYTE_VALUES[raw], starts, ends) >> np.uint64(64 - WORD_BITS)
        line = np.searchsorted(np.flatnonzero(raw == 10), starts)
        long_enough = np.bincount(line, minlength=1) >= min_words
        lines = np.flatnonzero(long_enough)
        if len(lines) >> BLOCK_LINE_BITS:
            raise ValueError(f"a text has more than 2**{BLOCK_LINE_BITS} lines")
        # One sort of one number per word orders by line, then word.
        keep = long_enough[line]
        line = (np.cumsum(long_enough) - 1)[line[keep]].astype(np.uint64)
        key = distinct((line << np.uint64(WORD_BITS)) | tokens[keep])
        self.tokens = key.astype(np.uint32)
        self.size = np.bincount((key >> np.uint64(WORD_BITS)).astype(np.int64), minlength=len(lines))
        self.first = np.cumsum(self.size) - self.size
        hashes = mix(self.tokens.astype(np.uint64))
        self.sets = (np.add.reduceat(hashes, self.first) if len(lines) else hashes).view(np.int64)
        text_first = np.cumsum([0] + [text.count(b"\n") + 1 for text in data])
        self.doc = np.searchsorted(text_first, lines, side="right") - 1
        self.number = lines - text_first[self.doc]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list]]:
    """Ids and texts in blocks of about a million characters, so that numpy calls pay off."""
    for batch in batches:
        size = batch["text"].str.len().fillna(0).cumsum() // TEXT_BLOCK
        for _, block in batch.groupby(size.to_numpy()):
            yield block["doc_id"].to_numpy(np.int64), block["text"].tolist()


def _line_keys(ids: np.ndarray, lines: LineSets) -> np.ndarray:
    """Corpus order of lines: document id, then line, in one number."""
    if lines.number.max(initial=0) >= 1 << LINE_BITS:
        raise ValueError(f"a text has more than 2**{LINE_BITS} lines")
    return (ids[lines.doc] << LINE_BITS) + lines.number


def lines_and_counts(docs: DataFrame, min_words: int) -> DataFrame:
    """The set and the place of every line; apart from these, word counts by hash bucket.

    ``words`` holds the set's word hashes, once per task: with the line where the task met it first.
    Every task adds one row for each slice of its count table, which has a fixed size.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        seen: set[int] = set()
        for ids, texts in _blocks(batches):
            lines = LineSets(texts, min_words)
            total += np.bincount(lines.tokens >> np.uint32(WORD_BITS - COUNT_BITS),
                                 minlength=len(total)).astype(np.uint32)
            words: list[bytes | None] = []
            data = lines.tokens.tobytes()
            for value, a, n in zip(lines.sets.tolist(), (lines.first * 4).tolist(), (lines.size * 4).tolist()):
                words.append(None if value in seen else data[a:a + n])
                seen.add(value)
            if len(seen) > SEEN_SETS:
                seen.clear()
            yield pd.DataFrame({"set": lines.sets, "line": _line_keys(ids, lines), "words": words,
                                "slice": -1, "counts": None})
        yield pd.DataFrame({"set": 0, "line": 0, "words": None, "slice": np.arange(COUNT_SLICES),
                            "counts": [x.tobytes() for x in np.split(total, COUNT_SLICES)]})

    return docs.mapInPandas(scan, "set long, line long, words binary, slice int, counts binary")


def word_rarity(counts: DataFrame) -> np.ndarray:
    """The binary logarithm of how many lines of the corpus have a word of each hash bucket."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=np.uint32).astype(np.int64) for x in group["counts"]).clip(max=2**32 - 1)
        return pd.DataFrame({"slice": group["slice"][:1], "counts": [total.astype(np.uint32).tobytes()]})

    rows = counts.groupBy("slice").applyInPandas(add, "slice int, counts binary").collect()
    if not rows:
        return np.zeros(1 << COUNT_BITS, dtype=np.uint64)
    total = np.concatenate([np.frombuffer(r["counts"], dtype=np.uint32) for r in sorted(rows)])
    return np.minimum(np.log2(np.maximum(total, 1)), (1 << RARITY_BITS) - 1).astype(np.uint64)


def bitmap_place(values: np.ndarray) -> np.ndarray:
    """Where a bitmap holds the bit of a word or of a line, whose document counts 31 times."""
    return (values + 31 * (values >> LINE_BITS)) & ((1 << FILTER_BITS) - 1)


def bitmap(values: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set at the ``bitmap_place`` of each value of the only column.

    It lets a scan leave out most rows that a later join would drop.
    """
    value = F.col(values.columns[0])
    bit = (value + 31 * F.shiftright(value, LINE_BITS)).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    rows = (values.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros(1 << FILTER_BITS, dtype=bool)
    for row in rows:  # at most 2 ** FILTER_BITS / 32768 rows
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
        out[(row["bucket"] - 1) * len(bits):][:len(bits)] = bits
    return out


def prefix_rows(sets: DataFrame, rarity: np.ndarray, similarity: float, only: np.ndarray | None = None) -> DataFrame:
    """A row for each of the rarest words of a set.

    Two sets of at least the similarity share one of the first size - ceil(similarity * size) + 1
    words. Words that no other line has are left out. The ``SKETCH`` columns hold 64 parities of the
    set each: two sets have at least as many different words as parities. ``shape`` is the word's place in the
    order and, in its lower half, the size of the set. ``only`` is a bitmap of the wanted words.
    """
    tables = sets.sparkSession.sparkContext.broadcast((rarity, only))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity, only = tables.value
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch["words"]), dtype=np.uint32).astype(np.uint64)
            size = batch["words"].str.len().to_numpy(np.int64) // 4
            first = np.cumsum(size) - size
            part, bit = np.divmod(tokens % np.uint64(64 * len(SKETCH)), np.uint64(64))
            bit = np.uint64(1) << bit
            sketch = {name: np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), first).view(np.int64)
                      for i, name in enumerate(SKETCH)}
            # One sort of one number per word orders by line, then rarity, then word.
            key = np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(WORD_BITS + RARITY_BITS), size)
            key |= (rarity[tokens >> np.uint64(WORD_BITS - COUNT_BITS)] << np.uint64(WORD_BITS)) | tokens
            tokens = np.sort(key).astype(np.uint32).astype(np.int64)
            long = (size - np.ceil(similarity * size - 1e-9) + 1).astype(np.int64)
            line = np.repeat(np.arange(len(size)), long)
            place = np.arange(len(line)) - np.repeat(np.cumsum(long) - long, long)
            token = tokens[first[line] + place]
            keep = rarity[token >> (WORD_BITS - COUNT_BITS)] > 0
            if only is not None:
                keep &= only[bitmap_place(token)]
            line, place, token = line[keep], place[keep], token[keep]
            yield pd.DataFrame({"token": token, "set": batch["set"].to_numpy()[line],
                                "shape": place << 32 | size[line],
                                **{name: values[line] for name, values in sketch.items()}})

    schema = "token long, set long, shape long, " + ", ".join(f"{name} long" for name in SKETCH)
    return sets.mapInPandas(emit, schema)


def word_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``token``, in blocks of about ``PAIR_BLOCK`` rows with all rows of their words.

    Comparing a block takes as many steps as its commonest word has rows, so many words go together.
    """
    waiting: list[pd.DataFrame] = []
    n_waiting = 0
    for batch in batches:
        token = batch["token"].to_numpy()
        last = np.searchsorted(token, token[-1]) if n_waiting + len(batch) >= PAIR_BLOCK else 0
        if last:
            yield pd.concat([*waiting, batch.iloc[:last]])
            waiting, n_waiting = [], 0
        waiting.append(batch.iloc[last:])
        n_waiting += len(waiting[-1])
    if waiting:
        yield pd.concat(waiting)


def candidate_pairs(rows: DataFrame, similarity: float, most: int | None,
                    only: np.ndarray | None = None) -> DataFrame:
    """Pairs (set, other) that share a rare word and pass the length, position and sketch filters.

    ``other`` is the earlier one. ``most`` bounds how many partners a row takes from one
    word, the earliest lines first, since variants of a line are closest to its original; where it
    is reached, ``open_word`` is that word. ``only`` is a bitmap of the sets that partners are wanted for.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(only)

    def pairs_of(group: pd.DataFrame) -> pd.DataFrame:
        """``group`` holds all rows of its words."""
        token = group["token"].to_numpy()
        again = token[1:] == token[:-1]
        order = np.flatnonzero(np.append(again, False) | np.append(False, again))  # words of several sets
        order = order[np.lexsort((group["set"].to_numpy()[order], token[order]))]
        token, sets, shape = (group[x].to_numpy()[order] for x in ("token", "set", "shape"))
        sketches = [group[x].to_numpy()[order].view(np.uint64) for x in SKETCH]
        place, size = shape >> 32, shape & 0xFFFFFFFF
        active, taken = np.arange(len(token)), np.zeros(len(token), dtype=np.int32)
        head = np.searchsorted(token, token)
        if wanted.value is not None:
            active = active[wanted.value[bitmap_place(sets)]]
        found, step = [np.zeros((0, 2), dtype=np.int64)], 0
        while len(active):
            active = active[head[active] + step < active]
            other = head[active] + step
            step += 1
            a, b = size[active], size[other]
            near = np.flatnonzero(np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9)
            row, partner, a, b = active[near], other[near], a[near], b[near]
            need = np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)
            fits = np.flatnonzero((np.minimum(a - place[row], b - place[partner]) >= need) & (sets[row] != sets[partner]))
            row, partner, most_odd = row[fits], partner[fits], (a + b - 2 * need)[fits]
            odd = sum(np.bitwise_count(x[row] ^ x[partner]).astype(np.int64) for x in sketches)
            alike = odd <= most_odd
            found.append(np.column_stack([row[alike], partner[alike]]))
            taken[row[alike]] += 1
            if most:
                active = active[taken[active] < most]
        row, other = np.concatenate(found).T
        full = pd.Series(token[row], dtype="Int64").where(taken[row] == (most or -1))
        return pd.DataFrame({"set": sets[row], "other": sets[other], "open_word": full})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in word_blocks(batches):
            yield pairs_of(block)

    # Sorting by one number is much cheaper for Spark than by two; lines are put in order above.
    return (rows.repartition("token").sortWithinPartitions("token")
            .mapInPandas(match, "set long, other long, open_word long"))


def set_words(sets: DataFrame, only: np.ndarray) -> DataFrame:
    """The words of the sets that the bitmap ``only`` lets through."""
    wanted = sets.sparkSession.sparkContext.broadcast(only)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[wanted.value[bitmap_place(batch["set"].to_numpy())]]

    return sets.select("set", "words").mapInPandas(emit, "set long, words binary")


def repeated_sets(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The sets that have a partner of at least the exact similarity.

    A set is compared with the partner that it shares most rare words with; only if that one
    is not similar, with all others.
    """
    counted = pairs.groupBy("set", "other").agg(F.count("*").alias("shared")).checkpoint()
    wanted = counted.select("set").union(counted.select("other")).distinct()
    words = set_words(sets, bitmap(wanted)).join(wanted, "set").checkpoint()

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)]))
            common = np.count_nonzero(both[1:] == both[:-1])
            out.append(common >= similarity * (len(both) - common) - 1e-9)
        return pd.Series(out, dtype=bool)

    def similar(some: DataFrame) -> DataFrame:
        return (some.join(words.withColumnRenamed("words", "a"), "set")
                .join(words.select(F.col("set").alias("other"), F.col("words").alias("b")), "other")
                .where(alike("a", "b")).select("set").distinct())

    best = counted.groupBy("set").agg(F.max_by("other", F.struct("shared", "other")).alias("other"))
    found = similar(best).checkpoint()
    rest = counted.join(found, "set", "left_anti").join(best, ["set", "other"], "left_anti")
    return found.union(similar(rest)).checkpoint()


@contextmanager
def shuffles_dropped_after_use(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete an action's shuffle files when it ends, for steps that save their results."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5,
                 similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and ``removed_lines``.

    A line goes if an earlier line of the corpus (by document id, then place) has a word set of
    at least the given Jaccard similarity, whether that line stays or not. Lines of fewer than
    ``min_words`` words stay. Null texts stay null; a document may be left with an empty text.
    Ids may be any whole numbers of 64 bits. A text of over 134 million lines stops the job.
    Rows with a null id are passed on as they are, and rows that share an id count as one
    document. A column named ``removed_lines`` is replaced.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    # Ids too large to share a number with the line, such as hashes, are replaced by their places in order.
    order = None
    if high is not None and max(-low, high) >> (62 - LINE_BITS):
        order = global_ordinal(rows.select("doc_id").distinct(), [F.col("doc_id")], "place").checkpoint()
        rows = rows.join(order, "doc_id").select(F.col("place").alias("doc_id"), "text")
    with shuffles_dropped_after_use(spark):
        scan = new_output_dir(spark, "line_sets")
        lines_and_counts(rows, min_words).write.option("compression", "zstd").parquet(scan)
        scanned = spark.read.parquet(scan)
        lines = scanned.where("slice < 0").select("set", "line")
        rarity = word_rarity(scanned.where("slice >= 0").select("slice", "counts"))
        first = lines.groupBy("set").agg(F.min("line").alias("first")).checkpoint()

        # Each task kept a set at the first line it met, which need not be the first of the corpus.
        # From here on, a set goes by the number of its first line.
        path = new_output_dir(spark, "first_lines")
        (scanned.where("words is not null").select("set", "words").dropDuplicates(["set"]).join(first, "set")
         .select(F.col("first").alias("set"), "words").write.option("compression", "zstd").parquet(path))
        ordered = spark.read.schema("set long, words binary").parquet(path)
        path = new_output_dir(spark, "placed_lines")
        lines.join(first, "set").select("line", "first").write.option("compression", "zstd").parquet(path)
        placed = spark.read.schema("line long, first long").parquet(path)
        # All that is needed of the scan is saved by now, and its words would take up as much disk again.
        remove_output_dir(spark, scan)

        pairs = candidate_pairs(prefix_rows(ordered, rarity, similarity), similarity, PARTNERS).checkpoint()
        repeats = repeated_sets(ordered, pairs, similarity)
        # Sets with untried partners and no earlier similar one so far are compared with all of them.
        untried = pairs.where("open_word is not null").join(repeats, "set", "left_anti").checkpoint()
        if not untried.isEmpty():
            again = prefix_rows(ordered, rarity, similarity, bitmap(untried.select("open_word").distinct()))
            rest = (candidate_pairs(again, similarity, None, bitmap(untried.select("set").distinct()))
                    .join(untried.select("set").distinct(), "set").checkpoint())
            repeats = repeats.union(repeated_sets(ordered, rest, similarity)).distinct()
    gone = (placed.join(repeats.select(F.col("set").alias("first"), F.lit(True).alias("repeat")), "first", "left")
            .where("line > first or repeat"))
    places_gone = unused_name(docs, "gone")
    marks = (gone.groupBy(F.shiftright("line", LINE_BITS).alias(id_col))
             .agg(F.collect_set(F.col("line").bitwiseAND((1 << LINE_BITS) - 1).cast("int")).alias(places_gone)))
    if order:
        marks = marks.join(order, marks[id_col] == order["place"]).select(order["doc_id"].alias(id_col), places_gone)

    def without_gone(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), places_gone)
        return F.array_join(F.transform(places, lambda i: parts[i]), "\n")

    # The one-element array names the split text, which would else be split again for every line.
    cut = F.transform(F.array(F.split(F.col(text_col), "\n")), without_gone)[0]
    text = F.when(F.col(places_gone).isNull(), F.col(text_col)).otherwise(cut)
    return (docs.join(marks, id_col, "left").withColumn(text_col, text)
            .withColumn("removed_lines", F.coalesce(F.size(places_gone), F.lit(0))).drop(places_gone))
