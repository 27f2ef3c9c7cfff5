"""The filter audit against applying every order of the filters. All rows are made up for the tests."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from kestrel.llm.filter_audit import audit_filters, mark_repeats


def test_counts_match_filtering_in_every_order(spark):
    rows = [(i, ("x", "y", None)[i % 7 % 3], i * i % 8, i % 5 == 0, None if i % 4 else i % 3 == 0) for i in range(60)]
    rows += [(1, "x", None, None, None), (None, "alone", 0, False, False)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, fails int, good boolean, toxic boolean")
    conditions = {x: F.col("fails").bitwiseAND(1 << i) != 0 for i, x in enumerate("PQR")}
    found = audit_filters(docs, conditions, F.col("source"), {"good": F.col("good"), "toxic": F.col("toxic")})
    expected, shapley = {}, {}
    for part in ("x", "y", "", "alone"):
        own = [(r[2] or 0, bool(r[3]), bool(r[4])) for r in rows if (r[1] or "") == part]
        for order in permutations("PQR"):
            left = own
            for step, name in enumerate(order, 1):
                bit = 1 << "PQR".index(name)
                gone = [r for r in left if r[0] & bit]
                left = [r for r in left if not r[0] & bit]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(bool(r[0] & bit) for r in own) - len(gone), sum(r[0] == bit for r in own),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
    got = {(r.part, r.filter_order, r.step): r for r in found.collect()}
    assert len(got) == found.count() == 4 * 6 * 3
    for key, row in got.items():
        counts = (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost)
        assert counts == expected[key] and row.shapley == shapley[key[0], key[1][key[2] - 1]]
    assert audit_filters(docs.limit(0), conditions, F.col("source"), {}).collect() == []


def test_repeats_are_those_after_the_first_id(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (1, "a"), (None, "a"), (4, "a"), (5, None), (6, None)]
    found = mark_repeats(spark.createDataFrame(rows, "doc_id long, digest string"), "doc_id", "digest").collect()
    assert sorted((r.doc_id or 0, r.is_repeat) for r in found) == [
        (0, False), (1, False), (1, False), (2, False), (3, True), (4, True), (5, False), (6, False)]
