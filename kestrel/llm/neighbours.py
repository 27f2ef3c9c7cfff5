"""Approximate nearest neighbours by an adaptive scan over vector dimensions.

Vectors are turned by a random rotation and dealt to lists around centroids. A query visits
the lists nearest to it. Inside a list the rotated vectors lie in blocks of columns; after
each block a hypothesis test on the partial distances drops the candidates that are most
unlikely to be among the nearest. The survivors' distances are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.sampling import bounded_sample
from kestrel.session import shared_dir

COLUMNS = 16
SCAN_ROWS = 2048
VECTORS_PER_TASK = 50_000
QUERIES_PER_TASK = 5_000


@dataclass
class VectorLists:
    """Rotation and centroids, fitted on a bounded sample; every vector is put in a list."""

    rotation: np.ndarray
    centroids: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ self.centroids.T
                + (self.centroids ** 2).sum(axis=1)[None, :])


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 15) -> VectorLists:
    """k-means centroids of the sample and a random rotation, the same on every run."""
    rng = np.random.default_rng(3)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    found = VectorLists(rotation, sample[rng.choice(len(sample), lists, replace=False)])
    for _ in range(rounds):
        nearest = found.distances(sample).argmin(axis=1)
        sums = np.zeros_like(found.centroids)
        np.add.at(sums, nearest, sample)
        size = np.bincount(nearest, minlength=lists)
        found.centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], found.centroids)
    return found


def scan(ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, query_id: int, query: np.ndarray,
         k: int, turned: np.ndarray, doubt: float = 2.1) -> list[tuple[float, int]]:
    """The k nearest (distance, id) of one list; ``turned`` is the rotated list by columns."""
    dims = len(query)
    point = query @ rotation
    best: list[tuple[float, int]] = []
    for start in range(0, len(ids), SCAN_ROWS):
        alive = np.arange(start, min(start + SCAN_ROWS, len(ids)))
        alive = alive[ids[alive] != query_id]
        if len(best) == k:
            limit = best[-1][0] ** 2
            partial = np.zeros(len(alive))
            for seen in range(0, dims, COLUMNS):
                until = min(seen + COLUMNS, dims)
                partial += ((turned[seen:until, alive] - point[seen:until, None]) ** 2).sum(axis=0)
                bound = 1 + 1e-6 if until == dims else (1 + doubt / until ** 0.5) ** 2 * until / dims
                keep = partial <= limit * bound + 1e-12
                alive, partial = alive[keep], partial[keep]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
        top = np.lexsort((ids[alive], exact))[:k]
        best = sorted(best + list(zip(exact[top].tolist(), ids[alive][top].tolist())))[:k]
    return best


def _stack(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One vector per id (the smallest, if an id repeats), without null, zero or non-finite ones."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(usable & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
            .groupBy("id").agg(F.min("vector").alias("vector")))


def probes_for_recall(placed: DataFrame, queries: pd.DataFrame, lists: VectorLists, k: int, recall: float) -> int:
    """How many lists a query must visit so that they hold the given share of its true neighbours.

    The true neighbours of ``queries`` are found by comparing them with every row of ``placed``.
    """
    ids, points = queries["id"].to_numpy(), _stack(queries["vector"])

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "id": [], "list": [], "score": []})
        for batch in batches:
            vectors, own = _stack(batch["vector"]), batch["id"].to_numpy()
            distance = (vectors ** 2).sum(axis=1) - 2 * points @ vectors.T + (points ** 2).sum(axis=1)[:, None]
            distance[ids[:, None] == own] = np.inf
            near = np.argpartition(distance, min(k, len(own)) - 1, axis=1)[:, :k]
            found = pd.DataFrame({"query": np.repeat(np.arange(len(ids)), near.shape[1]), "id": own[near.ravel()],
                                  "list": batch["list"].to_numpy()[near.ravel()],
                                  "score": np.take_along_axis(distance, near, axis=1).ravel()})
            best = pd.concat([best, found[np.isfinite(found["score"])]]).sort_values(["score", "id"]).groupby("query").head(k)
        yield best.astype({"query": int, "id": int, "list": int, "score": float})

    place = Window.partitionBy("query").orderBy("score", "id")
    true = (placed.select("id", "vector", "list").mapInPandas(closest, "query int, id long, list int, score double")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query", "list").collect())
    if not true:
        return 1
    visit = lists.distances(points).argsort(axis=1, kind="stable").argsort(axis=1)
    needed = np.sort([visit[row["query"], row["list"]] + 1 for row in true])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 10, sample_rows: int = 20_000,
                       list_rows: int = 1000, max_lists: int = 4096, probes: int = 24,
                       recall: float = 0.95, test_queries: int = 200) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, the id, score (distance).

    ``is_query`` picks the query rows by ``id_col``. Lists are fitted on at most ``sample_rows``
    vectors and hold every vector. A query visits at least its ``probes`` nearest
    lists, and more if those hold too few vectors or less than ``recall`` of the true neighbours of
    ``test_queries`` queries, which are compared with all vectors. Equal distances go to the smaller id. Large lists and lists with
    many queries are dealt to several tasks in blocks. All vectors have the same length.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable_vectors(vectors, id_col, vector_col).checkpoint()
    schema = "query_id long, rank int, vec_id long, score double"
    total = rows.count()
    if total == 0:
        return spark.createDataFrame([], schema)
    sample = _stack(bounded_sample(rows, "id", sample_rows).toPandas()["vector"])
    lists = fit_lists(sample, max(1, min(max_lists, total // list_rows, len(sample) // 8)))

    @F.pandas_udf("int")
    def own_list(column: pd.Series) -> pd.Series:
        return pd.Series(lists.distances(_stack(column)).argmin(axis=1)) if len(column) else pd.Series([], dtype=int)

    placed = rows.withColumn("list", own_list("vector")).checkpoint()
    size = np.zeros(len(lists.centroids), dtype=np.int64)
    for row in placed.groupBy("list").count().collect():  # one row per list, at most max_lists
        size[row["list"]] = row["count"]

    queries = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id").select("id", "vector")
    if probes < len(size):
        tested = bounded_sample(queries, "id", test_queries).toPandas()
        if len(tested):
            probes = max(probes, probes_for_recall(placed, tested, lists, k, recall))

    @F.pandas_udf("array<int>")
    def near_lists(column: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series([], dtype=object)
        order = lists.distances(_stack(column)).argsort(axis=1, kind="stable")
        enough = (np.cumsum(size[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([o[:max(probes, n)] for o, n in zip(order, enough)])

    asked = queries.withColumn("list", F.explode(near_lists("vector"))).checkpoint()
    asked_size = {row["list"]: row["count"] for row in asked.groupBy("list").count().collect()}
    grid = spark.createDataFrame(
        [(i, int(-(-n // VECTORS_PER_TASK)) or 1, int(-(-asked_size.get(i, 0) // QUERIES_PER_TASK)) or 1)
         for i, n in enumerate(size.tolist())], "list int, vector_parts int, query_parts int")

    keys = ["list", "vector_part", "query_part"]

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row in one part of its own kind and in every part of the other kind."""
        return (frame.join(F.broadcast(grid), "list")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select(*[F.col(x).alias(x) for x in ("id", "vector", *keys)]))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            found = found.sort_values("id")
            ids, matrix = found["id"].to_numpy(), _stack(found["vector"])
            turned = np.ascontiguousarray((matrix @ lists.rotation).T)
            for query_id, query in zip(queries["id"], _stack(queries["vector"])):
                out += [(query_id, vec_id, score) for score, vec_id in
                        scan(ids, matrix, lists.rotation, query_id, query, k, turned)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    hits = (dealt(asked, "query_part", "vector_part").groupBy(*keys)
            .cogroup(dealt(placed, "vector_part", "query_part").groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    place = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
