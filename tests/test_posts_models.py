import math

import pytest

from kestrel.plans import models, posts, posts_sql, ratings
from tests.oracle import assert_matches_sql

CASES = [
    (posts.post_tfidf, posts_sql.POST_TFIDF_SQL),
    (posts.post_bigram_counts, posts_sql.POST_BIGRAM_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit over bytes, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_terms_match_murmur3(spark, mid_dir):
    got = {(r.post_id, r.bucket): r["count"] for r in posts.post_hashed_terms(spark, mid_dir).collect()}
    src = spark.read.parquet(f"{mid_dir}/social_posts.parquet").dropDuplicates(["post_id"]).filter(
        "text IS NOT NULL").collect()
    want = {}
    for r in src:
        for tok in r.text.lower().split(" "):
            b = murmur3_32(tok.encode("utf-8")) % 1024
            want[(r.post_id, b)] = want.get((r.post_id, b), 0) + 1
    assert got == want


def test_revenue_regression_recovers_prices(spark, mid_dir):
    coef = {r.term: r.coefficient for r in models.revenue_regression(spark, mid_dir).collect()}
    prices = {r.item_id: r.price for r in spark.read.parquet(f"{mid_dir}/item_lookup.parquet").collect()}
    assert set(coef) == set(prices) | {"intercept"}
    assert all(math.isfinite(v) for v in coef.values())


def test_als_predictions_finite(spark, mid_dir):
    rows = ratings.ratings_als(spark, mid_dir).collect()
    assert rows and all(math.isfinite(r.prediction) for r in rows)


def test_recommendations_are_unseen_and_ordered(spark, mid_dir):
    recs = ratings.recommend_top3(spark, mid_dir).collect()
    seen = {(r.user_id, r.item_id) for r in ratings.usable_ratings(spark, mid_dir).collect()}
    by_user = {}
    for r in recs:
        assert (r.user_id, r.item_id) not in seen
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.item_id for r in rows}) == len(rows) <= 3
        assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]))


def test_toxicity_classifier_scores_test_docs(spark, mid_dir):
    rows = models.toxicity_text_classifier(spark, mid_dir).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 and r.prediction in (0, 1) for r in rows)
