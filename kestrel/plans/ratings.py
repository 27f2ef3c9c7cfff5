"""Explicit-feedback matrix factorisation of item ratings, and top-3 recommendations.

Ratings with no item are dropped; a pair rated several times keeps its latest rating.
Recommendations are the exact largest products of user and item vectors over the items a user
has not rated; the lengths of the vectors rule out most pairs before they are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedupe import latest_per_key
from kestrel.operators.ml import split_side
from kestrel.operators.ordering import global_ordinal
from kestrel.session import new_output_dir, shared_dir
from kestrel.sources.reports import write_report
from kestrel.sources.tables import read_table

DEFAULT_SEED = 42
SCORED_TOGETHER = 512


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, item): the latest, ties to the higher rating; no null items."""
    r = read_table(spark, data_dir, "ratings").filter(F.col("item_id").isNotNull())
    latest = latest_per_key(r, ["user_id", "item_id"], [F.col("rated_at"), F.col("rating")])
    return latest.select("user_id", "item_id", "rating")


def numbered(ratings: DataFrame, id_col: str, name: str) -> DataFrame:
    """Every id with a number of 32 bits, as the factorisation needs: itself if all fit, else its place."""
    ids = ratings.select(id_col).distinct()
    low, high = ids.agg(F.min(id_col), F.max(id_col)).first()
    if low is not None and (low < -2**31 or high >= 2**31):
        ids = global_ordinal(ids, [F.asc(id_col)], name)
    else:
        ids = ids.withColumn(name, F.col(id_col))
    return ids.withColumn(name, F.col(name).cast("int"))


def numbered_ratings(ratings: DataFrame) -> DataFrame:
    """``ratings`` with ``user`` and ``item``, the numbers of their ids."""
    return (ratings.join(numbered(ratings, "user_id", "user"), "user_id")
            .join(numbered(ratings, "item_id", "item"), "item_id"))


def _als(spark: SparkSession, seed: int) -> ALS:
    # Rank, iterations and regularisation of the shop's rating model. The factor blocks
    # follow the cluster's parallelism (MLlib's default of 10 would cap a large cluster).
    blocks = max(10, spark.sparkContext.defaultParallelism)
    return ALS(rank=10, maxIter=5, regParam=0.01, userCol="user", itemCol="item",
               ratingCol="rating", coldStartStrategy="drop", seed=seed,
               numUserBlocks=blocks, numItemBlocks=blocks)


def ratings_als(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, table_dir: str | None = None) -> DataFrame:
    """Hold-out predictions of an ALS fit on a seeded 80/20 split (cold-start pairs dropped).

    The predictions are written under ``table_dir`` with their error (``rmse``) in ``report``.
    """
    # ALS caches its own rating blocks, so the input is not persisted here.
    data = numbered_ratings(usable_ratings(spark, data_dir)).withColumn(
        "_side", split_side(seed, [0.8, 0.2], ["train", "test"], "user_id", "item_id"))
    model = _als(spark, seed).fit(data.filter("_side = 'train'").drop("_side"))
    out = table_dir or new_output_dir(spark, "ratings_holdout")
    (model.transform(data.filter("_side = 'test'")).select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"), "rating",
        F.col("prediction").cast("double").alias("prediction")).write.parquet(f"{out}/predictions"))
    pred = spark.read.parquet(f"{out}/predictions")
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating").evaluate(pred)
    write_report(spark, f"{out}/report", {"rmse": rmse})
    return pred


def unit_blocks(items: DataFrame, block_items: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Item ids and factor vectors in blocks, longest vectors first."""
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    placed = global_ordinal(items.select("id", "features", length.alias("length")), [F.desc("length"), F.asc("id")], "place")
    placed = placed.select("id", "features", "place").checkpoint()
    for first in range(0, placed.count(), block_items):
        block = placed.where(F.col("place").between(first + 1, first + block_items)).toPandas().sort_values("place")
        yield block["id"].to_numpy(), np.array(block["features"].tolist(), dtype=np.float64)


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, n: int, block_items: int = 500_000) -> DataFrame:
    """The ``n`` unseen items of largest inner product for each user, exactly: user, item, score.

    ``users`` and ``items`` hold ``id`` and ``features``, ``seen`` pairs of ``user`` and ``item``. A
    product is at most the length of the two vectors multiplied, and items come longest first. So a
    user is done as soon as no item left is long enough to beat the n-th best found. Ties go to the
    smaller item. Items are sent out in blocks of bounded size, and users that are done take no
    part in later blocks.
    """
    spark = users.sparkSession
    known = seen.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("seen"))
    state = users.join(known, "id", "left").select(
        "id", "features", F.coalesce("seen", F.array().cast("array<long>")).alias("seen"),
        F.array().cast("array<long>").alias("items"), F.array().cast("array<double>").alias("scores"))
    for block in unit_blocks(items, block_items):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, vectors = shared.value
            for batch in batches:
                found = top_products(np.array(batch["features"].tolist(), dtype=np.float64), ids, vectors, batch["seen"].tolist(),
                                     batch["items"].tolist(), batch["scores"].tolist(), n)
                yield batch.assign(items=found[0], scores=found[1])

        state = state.mapInPandas(search, state.schema).checkpoint()
    return (state.select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("items", "scores")).alias("place", "found"))
            .select("user", (F.col("place") + 1).alias("rank"), F.col("found.items").alias("item"), F.col("found.scores").alias("score")))


def top_products(users: np.ndarray, ids: np.ndarray, vectors: np.ndarray, seen: list, items: list, scores: list,
                 n: int) -> tuple[list, list]:
    """``items`` and ``scores`` of each user after a block of items, which come longest first."""
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(users, axis=1)
    best = np.full((len(users), n), -np.inf)
    which = np.full((len(users), n), np.iinfo(np.int64).max)
    for i, (item, score) in enumerate(zip(items, scores)):
        best[i, :len(score)], which[i, :len(item)] = score, item
    active = np.arange(len(users))
    for first in range(0, len(ids), SCORED_TOGETHER):
        # The margin covers rounding, so that ties are seen.
        active = active[reach[active] * lengths[first] * (1 + 1e-9) >= best[active, -1]]
        if not len(active):
            break
        own = ids[first:first + SCORED_TOGETHER]
        order = np.argsort(own)
        product = users[active] @ vectors[first:first + SCORED_TOGETHER].T
        size = [len(seen[i]) for i in active]
        known = np.concatenate([seen[i] for i in active]).astype(np.int64)
        place = order[np.minimum(np.searchsorted(own, known, sorter=order), len(own) - 1)]
        hit = own[place] == known
        product[np.repeat(np.arange(len(active)), size)[hit], place[hit]] = -np.inf
        score = np.hstack([best[active], product])
        item = np.hstack([which[active], np.broadcast_to(own, product.shape)])
        row, column = np.nonzero(score >= np.partition(score, -n, axis=1)[:, -n:].min(axis=1, keepdims=True))
        order = np.lexsort((item[row, column], -score[row, column], row))
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)  # all rows keep n or more
        top = column[place < n].reshape(-1, n)
        best[active], which[active] = np.take_along_axis(score, top, 1), np.take_along_axis(item, top, 1)
    real = np.isfinite(best)
    return [x[y].tolist() for x, y in zip(which, real)], [x[y].tolist() for x, y in zip(best, real)]


def recommend_top3(spark: SparkSession, data_dir: str, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """For every user, the ``n`` best-predicted items they have not rated (ties by item id)."""
    shared_dir(spark)
    data = numbered_ratings(usable_ratings(spark, data_dir)).persist()
    model = _als(spark, seed).fit(data)
    item_ids = data.select("item", "item_id").distinct()
    items = model.itemFactors.join(item_ids, F.col("id") == F.col("item")).select(F.col("item_id").alias("id"), "features")
    found = best_unseen(model.userFactors, items, data.select("user", F.col("item_id").alias("item")), n)
    return found.join(data.select("user", "user_id").distinct(), "user").select(
        "user_id", "rank", F.col("item").alias("item_id"), F.col("score").alias("prediction"))
