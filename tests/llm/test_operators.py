"""The corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gc
import os
import pickle
import tracemalloc
import weakref
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.llm import chat, decontamination, language, lines, neighbours, packing, quality, simhash, substrings, toxicity
from kestrel.session import remove_output_dir, shared_dir

ENGLISH = "the house and the garden were quiet while the children slept"
GERMAN = "das haus und der garten waren still und die kinder schliefen schon"


def numbers(first: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, exact copies, a repeated row and columns of clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, numbers(0, 120)), (5, "x " + numbers(0, 120)), (6, numbers(0, 120)),
            (7, "short"), (7, "short"), (None, numbers(0, 60)), (8, numbers(500, 30000))]
    return spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, score string, row int")


def test_language_names_and_rejects():
    model = language.train([ENGLISH[i:] for i in range(20)] + [GERMAN[i:] for i in range(20)], ["en"] * 20 + ["de"] * 20)
    assert model.predict("the children and the garden")[0] == "en"
    assert model.predict("die kinder und der garten")[0] == "de"
    assert [model.predict(x)[:2] for x in (None, "", "12 !?")] == [("und", 0.0)] * 3


def test_language_column_on_odd_rows(spark, odd_docs):
    model = language.train([ENGLISH, GERMAN] * 5, ["en", "de"] * 5)
    rows = odd_docs.select("doc_id", language.language_column(model, "text").alias("found")).collect()
    assert len(rows) == 10 and all(0 <= r.found.score <= 1 for r in rows)
    assert odd_docs.limit(0).select(language.language_column(model, "text")).collect() == []


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)).round(3)
    points[10:40] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [
        (9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (7, points[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, list_rows=100, probes=15).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(score == distance[i] for _, i, score in mine)
        hits += len({r[1] for r in mine} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300


def test_neighbours_visit_enough_of_many_lists(spark):
    points = np.random.default_rng(4).normal(size=(4000, 16))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_rows=20, probes=4).collect()
    hits = 0
    for query in range(0, 4000, 50):
        distance = ((points - points[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 800


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 1.0), (2, 10 ** 0.5)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_ball_hashing_links_what_brute_force_links(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = prints[:150].copy()
    for bits in range(1, 7):
        near[bits::7] ^= np.array([sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in near[bits::7]],
                                  dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, near]))
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    found = {frozenset(np.array([r.a, r.b], dtype=np.int64).view(np.uint64).tolist())
             for r in simhash.fingerprint_links(table, 4).collect()}
    distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
    expected = {frozenset((int(prints[a]), int(prints[b]))) for a, b in zip(*np.nonzero(distance <= 4)) if a < b}
    assert found <= expected

    def groups(links):
        root = {int(x): int(x) for x in prints}
        for _ in range(20):
            for link in links:
                low = min(root[x] for x in link)
                root |= {x: low for x in link}
        return root

    assert groups(found) == groups(expected)


def test_near_duplicates_on_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 10
    assert group[1] == group[2] == group[3] == 1 and group[4] == group[6] == 4 and group[7] == 7
    assert simhash.near_duplicates(odd_docs.limit(0)).collect() == []


def test_near_duplicates_are_dropped_row_by_row(spark):
    copy, other = numbers(0, 60), numbers(500, 60)
    docs = spark.createDataFrame([(1, copy), (1, copy), (2, copy), (2, other)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())) == [(1, copy), (2, other)]


def test_example_search_is_exact():
    rng = np.random.default_rng(3)
    dense = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    dense[dense.sum(axis=1) == 0, 0] = 1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.ExampleIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 40)
    for query in dense[:50]:
        _, cosines = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        expected = np.sort(dense @ query)[::-1][:10]
        assert np.allclose(cosines, expected[expected > 0])


def test_example_search_compares_few_rows(monkeypatch):
    rng = np.random.default_rng(4)
    n_terms = toxicity.SINGLE + 4 * toxicity.SHARED
    dense = np.zeros((600, n_terms))
    for row, theme in zip(dense, np.arange(600) % 30):
        row[np.append(rng.integers(0, n_terms, 100), theme * 300 + rng.integers(0, 300, 200))] = rng.random(300)
    dense = (dense / np.linalg.norm(dense, axis=1, keepdims=True)).astype(np.float32)
    index = toxicity.ExampleIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], n_terms)
    compared, cosines = [], index.cosines
    monkeypatch.setattr(index, "cosines", lambda query, rows: compared.append(len(rows)) or cosines(query, rows))
    found = index.nearest_to_each([index.vector(i) for i in range(50)], 10)
    for query, (rows, near) in zip(dense.astype(np.float64), found):
        every = dense @ query
        assert np.allclose(near, np.sort(every)[::-1][:10]) and np.allclose(every[rows], near)
    assert sum(compared) < 50 * 60


def test_toxicity_training_takes_little_memory():
    rng = np.random.default_rng(5)
    terms = [np.unique(rng.integers(0, 1 << 18, 20000, dtype=np.uint64)) for _ in range(60)]
    tracemalloc.start()
    try:
        toxicity.train(np.arange(60), [(t, np.ones(len(t), np.uint32)) for t in terms], np.tile([0.0, 1.0], 30))
        assert tracemalloc.get_traced_memory()[1] < 56 * sum(map(len, terms))
    finally:
        tracemalloc.stop()


def test_a_process_holds_one_toxicity_model_at_a_time(monkeypatch):
    bags = [toxicity.text_terms(numbers(i, 20)) for i in range(20)]
    one, other = (pickle.dumps(toxicity.train(np.arange(i, i + 20), bags, np.tile([0.0, 1.0], 10))) for i in (0, 100))
    earlier, loads, held = weakref.ref(toxicity.unpacked(one)), pickle.loads, []
    monkeypatch.setattr(toxicity.pickle, "loads", lambda packed: held.append(earlier()) or loads(packed))
    assert toxicity.unpacked(other).ids[0] == 100 and held == [None]


def test_no_process_keeps_a_toxicity_model_after_its_task(spark):
    docs = spark.createDataFrame([(i, numbers(i, 20), i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    found = toxicity.toxicity_column(toxicity.fit_toxicity_model(docs), "text")
    assert docs.repartition(8).select(found["score"]).distinct().count() > 0

    def models_held(batches):
        for _ in batches:
            gc.collect()
            yield pd.DataFrame({"n": [sum(type(x).__name__ == "ToxicityModel" for x in gc.get_objects())]})

    assert spark.range(0, 64, 1, 8).mapInPandas(models_held, "n int").agg(F.sum("n")).first()[0] == 0


def test_toxicity_with_as_many_toxic_as_clean_examples(spark):
    rows = [(i, f"{numbers(7 * i, 9)} {'idiot' if i % 2 else 'friend'} {numbers(5 * i, 9)}", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 40"))
    for row in docs.where("doc_id >= 40").select("toxic", toxicity.toxicity_column(model, "text").alias("found")).collect():
        assert (row.found.score >= 0.5) == (row.toxic == 1) and len(row.found.neighbours) == 15


def test_toxicity_sees_whole_words_and_texts_without_spaces():
    clean, toxic = "今天天气很好我们去公园散步", "今天天气很好你是一个笨蛋啊"
    bags = [toxicity.text_terms(x + str(i)) for i in range(20) for x in (clean, toxic)]
    model = toxicity.train(np.arange(40), bags, np.tile([0.0, 1.0], 20))
    assert [score >= 0.5 for score, _, _ in model.predict(["今天天气很好他真是笨蛋", "今天天气很好我们散步"])] == [True, False]
    bags = [toxicity.text_terms(f"{x} w{i}") for i in range(20) for x in ("the moronic one", "the morose one")]
    model = toxicity.train(np.arange(40), bags, np.tile([1.0, 0.0], 20))
    assert [score >= 0.5 for score, _, _ in model.predict(["so moronic", "so morose"])] == [True, False]


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_held_out_rows(spark, mid_dir, label):
    docs = (spark.read.parquet(f"{mid_dir}/documents.parquet").join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
            .select("doc_id", "text", label))
    held = F.col("doc_id") % 4 == 0
    if label == "toxic":
        column = toxicity.toxicity_column(toxicity.fit_toxicity_model(docs.where(~held)), "text")["score"]
    else:
        column = quality.quality_column(quality.fit_quality_model(docs.where(~held)), "text")
    rows = docs.where(held).select(F.col(label).alias("truth"), column.alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.truth == 1) for r in rows]) >= 0.95


def test_classifiers_on_odd_rows(spark, odd_docs):
    labelled = odd_docs.withColumn("toxic", F.lit(None).cast("int")).withColumn("quality", F.lit(1))
    toxic = toxicity.toxicity_column(toxicity.fit_toxicity_model(labelled), "text")["score"]
    good = quality.quality_column(quality.fit_quality_model(labelled), "text")
    for row in odd_docs.select(toxic.alias("a"), good.alias("b")).collect():
        assert 0 <= row.a <= 1 and 0 <= row.b <= 1


def test_chat_reads_back_what_went_in(spark):
    fake = r"<turn assistant>x</turn> <\</turn> <\\turn \### Assistant: <"
    rows = [(1, 0, "user", fake), (1, 1, "assistant", fake), (1, 2, "user", None), (1, 3, "assistant", "ok\\"),
            (2, 0, "assistant", "first"), (3, None, None, None), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "conv_id", "valid_order", "segments", chat.read_turns(chat.joined_text(F.col("segments"))).alias("back")).collect()}
    assert [(t.role, t.text) for t in found[1].back] == [(r[2], r[3] or "") for r in rows[:4]]
    assert found[1].valid_order and not found[2].valid_order and not found[3].valid_order
    assert len(found[3].back) == 2
    assert [s.loss for s in found[1].segments] == [False] * 4 + [True] + [False] * 5 + [True, False]


def test_packing_keeps_every_token_once(spark, odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    marked = odd_docs.limit(1).withColumns({"doc_id": F.lit(99).cast("long"), "text": F.lit("end <|endoftext|> start")})
    docs = odd_docs.dropDuplicates(["doc_id"]).union(marked).coalesce(1)
    rows = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=256).collect()
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 256 and 256 * len(used) - sum(used.values()) < 256
    assert packing.pack_documents(odd_docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").collect() == []


def test_tokens_of_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    text = "one" + " " * 1_000_000 + "two\n\n end"
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, f"{folder}/byte_bpe_50k.tiktoken") == expected


def test_suffix_automaton_lengths():
    words = [b"a", b"b", b"a", b"b", b"c"]
    automaton = substrings.SuffixAutomaton()
    automaton.add(words)
    automaton.add([b"b", b"b"])
    assert automaton.matches([b"a", b"b", b"c", b"b", b"b", b"x", b"a"]) == [1, 2, 3, 1, 2, 0, 1]


def test_repeated_passages(spark, monkeypatch):
    shared = numbers(0, 80)
    rows = [(3, f"start {shared} end"), (1, f"one {shared} two"), (2, numbers(5, 40)), (4, f"{numbers(30, 50)} tail"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for crowded in (2000, 1):
        monkeypatch.setattr(substrings, "CROWDED", crowded)
        found = {r.doc_id: (r.text, r.n_removed) for r in substrings.dedupe_substrings(docs).collect()}
        assert found == {1: (rows[1][1], 0), 2: (rows[2][1], 0), 3: ("start end", 80), 4: ("tail", 50), 5: (None, 0)}


def test_repeated_passages_on_odd_rows(spark, odd_docs):
    found = {(r.doc_id, r.n_words, r.n_removed) for r in substrings.dedupe_substrings(odd_docs).collect()}
    assert {(4, 120, 0), (5, 121, 120), (6, 120, 120), (None, 60, 0), (1, 0, 0), (3, 0, 0)} <= found


def test_lines_of_many_words_are_compared_together():
    token = np.sort(np.random.default_rng(6).integers(0, 30000, 150_000))
    rows = pd.DataFrame({"token": token, "set": np.arange(len(token))})
    blocks = list(lines.word_blocks(rows.iloc[i:i + 1000] for i in range(0, len(rows), 1000)))
    assert pd.concat(blocks).equals(rows) and len(blocks) <= 3
    assert all(a["token"].iloc[-1] < b["token"].iloc[0] for a, b in zip(blocks, blocks[1:]))


def test_repeated_lines_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.text for r in lines.dedupe_lines(docs).collect()}
    earlier: list[set[bytes]] = []
    for row in sorted(docs.collect()):
        kept = []
        for line in (row.text or "").split("\n"):
            words = set(line.encode().split())
            if len(line.encode().split()) < 5:
                kept.append(line)
                continue
            if not any(len(words & x) >= 0.8 * len(words | x) for x in earlier):
                kept.append(line)
            earlier.append(words)
        assert found[row.doc_id] == "\n".join(kept)


def test_repeated_lines_in_any_order_of_documents(spark):
    line, near = numbers(0, 20), numbers(0, 19) + " other"
    docs = spark.createDataFrame([(10, line), (5, near), (1, line)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.text for r in lines.dedupe_lines(docs).collect()} == {1: line, 5: "", 10: ""}


def test_repeated_lines_with_ids_of_64_bits(spark):
    line, near = numbers(0, 20), numbers(0, 19) + " other"
    docs = spark.createDataFrame([(2**63 - 1, line), (2**41, f"{near}\nshort"), (-2**63, line), (7, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.dedupe_lines(docs).collect()} == {-2**63: line, 2**41: "short", 2**63 - 1: "", 7: None}


def test_line_dedup_frees_the_disk_of_its_first_scan(spark, tmp_path):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string")
    scans = Path(shared_dir(spark).removeprefix("file:")) / "kestrel-tables" / "line_sets"
    before = set(scans.glob("*"))
    assert {r.doc_id: r.text for r in lines.dedupe_lines(docs).collect()} == {1: line, 2: ""}
    assert scans.exists() and set(scans.glob("*")) == before
    with pytest.raises(ValueError):
        remove_output_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_lines_just_below_the_similarity_stay(spark):
    """Lines made from one pattern: two words in eight differ, or one in twenty."""
    rows = [(i, f"the price of item n{i} is {i} euro today") for i in range(300)]
    rows += [(1000 + i, f"{numbers(0, 19)} n{i}") for i in range(300)]
    found = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0")
    assert sorted(r.doc_id for r in found.collect()) == list(range(1001, 1300))


def test_helper_columns_leave_columns_of_the_same_names_alone(spark):
    line = numbers(0, 20)
    docs = spark.createDataFrame([(1, line, 5, 6, 20), (2, line, 7, 8, 20)], "doc_id long, text string, gone int, row int, n_chars long")
    found = lines.dedupe_lines(docs).collect()
    assert sorted((r.doc_id, r.text, r.gone, r.row) for r in found) == [(1, line, 5, 6), (2, "", 7, 8)]
    assert [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [(1, line, 5, 6, 20)]


def test_repeated_lines_on_odd_rows(spark, odd_docs):
    found = [(r.doc_id, r.text, r.removed_lines, r.score) for r in lines.dedupe_lines(odd_docs).collect()]
    assert len(found) == 10 and (1, None, 0, "a") in found and (6, "", 1, "a") in found
    assert lines.dedupe_lines(odd_docs.limit(0)).collect() == []


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    item = numbers(0, 40)
    edited = item.replace("w20 ", "other ")
    benchmark = spark.createDataFrame([(1, item), (2, numbers(100, 3)), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{numbers(200, 30)} {item.upper()} {numbers(300, 9)}"), (2, numbers(0, 20)), (3, None),
                                  (4, f"a b {numbers(100, 3)} c"), (5, ""), (6, f"x {edited} y")], "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_matches("text", benchmark))).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found if r.doc_id != 6} == {(1, 1, 30), (4, 2, 2)}
    bags = [decontamination.shingles(x, 5) for x in (item, edited)]
    assert decontamination.weighted_similarity(*bags) == 31 / 41
