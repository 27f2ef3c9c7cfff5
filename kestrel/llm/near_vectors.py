"""Near-duplicate vectors: groups that chain through a least cosine.

Equal vectors are folded into one first. The others are dealt to shards, each with a
navigable small-world graph of its own, and the vectors of every shard are searched for in every
graph. A search keeps a beam of candidates; before each of these jobs the links of some vectors are
found by comparing them with the whole shard, and the beam is widened until the graph finds
them too. Cosines are then computed in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.neighbours import usable_vectors
from kestrel.llm.vector_graph import VectorGraph
from kestrel.session import shared_dir

FIRST_BEAM = 16
AUDIT_ROWS = 1000
AUDIT_RECALL = 0.995
ROUNDING = 1e-5
PAIRS_AT_ONCE = 1 << 18
SCAN_ROWS = 256
SHARD_ROWS = 5000
SHARD_BYTES = 1 << 27
HOT_CLASSES = 10_000

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def scan(points: np.ndarray, vectors: np.ndarray, least: float) -> Pairs:
    """All pairs (row of points, row of vectors) of at least the given cosine."""
    for first in range(0, len(points), SCAN_ROWS):
        row, other = np.nonzero(points[first:first + SCAN_ROWS] @ vectors.T >= least)
        yield row + first, other


def audited_search(graph: VectorGraph, points: np.ndarray, least: float) -> Pairs:
    """Pairs of at least the given cosine, with a beam wide enough to find those of an audited sample.

    If even the widest beam misses some, all pairs are compared.
    """
    sample = points[::-(-len(points) // AUDIT_ROWS)]
    true = [np.column_stack(x) for x in scan(sample, graph.vectors, least)]
    linked, wanted = np.unique(np.concatenate(true)[:, 0], return_counts=True)
    beam = FIRST_BEAM
    while len(linked):
        found = sum(len(query) for query, _ in graph.search(sample[linked], least, beam))
        if found >= AUDIT_RECALL * wanted.sum():
            break
        if beam >= len(graph.vectors):
            return scan(points, graph.vectors, least)
        beam *= 2
    return graph.search(points, least, beam)


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b. ``root`` leads every member to the smallest of its group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def shard_links(left: tuple, right: tuple, least: float, same: bool) -> pd.DataFrame:
    """How many vectors each vector of two shards links with between them, and a ``root`` of its group there."""
    (ids, copies, exact, _), (other_ids, other_copies, other_exact, graph) = left, right
    shift = 0 if same else len(ids)
    links, root = np.zeros(shift + len(other_ids), dtype=np.int64), np.arange(shift + len(other_ids))
    for query, node in audited_search(graph, exact.astype(np.float32), least - ROUNDING):
        for first in range(0, len(query), PAIRS_AT_ONCE):
            q, x = query[first:first + PAIRS_AT_ONCE], node[first:first + PAIRS_AT_ONCE]
            near = np.einsum("id,id->i", exact[q], other_exact[x]) >= least
            if same:
                near &= q != x
            q, x = q[near], x[near]
            links += np.bincount(q, weights=other_copies[x], minlength=len(links)).astype(np.int64)
            if not same:
                links += np.bincount(x + shift, weights=copies[q], minlength=len(links)).astype(np.int64)
            join_groups(root, q, x + shift)
    every = ids if same else np.concatenate([ids, other_ids])
    linked = links > 0
    return pd.DataFrame({"id": every[linked], "links": links[linked], "root": every[root[linked]]})


def distinct_links(vectors: DataFrame, total: int, least: float) -> DataFrame:
    """Per pair of shards and vector with links there: its ``id``, the number of ``links`` and a ``root``.

    ``vectors`` holds ``total`` different vectors with how many ``copies`` each stands for.
    """
    first = vectors.select(F.size("vector").alias("width")).first()
    # Shards and their number grow alike, as far as a shard fits a task.
    size = min(max(SHARD_ROWS, int(50 * total ** 0.5)), SHARD_BYTES // (8 * (first["width"] if first else 1)))
    shards = max(1, -(-total // size))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        exact = np.array(group["vector"].tolist(), dtype=np.float64)
        exact /= np.abs(exact).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        data = pickle.dumps((group["id"].to_numpy(), group["copies"].to_numpy(), exact, VectorGraph(exact)))
        return pd.DataFrame({"shard": group["shard"][:1], "data": [data]})

    graphs = (vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
              .groupBy("shard").applyInPandas(build, "shard int, data binary").checkpoint())

    def link(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:  # a small table may leave a shard without vectors
            return pd.DataFrame({"id": [], "links": [], "root": []})
        same = bool(left["a"][0] == left["b"][0])
        return shard_links(pickle.loads(left["data"][0]), pickle.loads(right["data"][0]), least, same)

    # Each pair of shards is searched once, the vectors of one in the graph of the other.
    asked = graphs.select(F.col("shard").alias("a"), F.explode(F.sequence("shard", F.lit(shards - 1))).alias("b"), "data")
    searched = graphs.select(F.explode(F.sequence(F.lit(0), "shard")).alias("a"), F.col("shard").alias("b"), "data")
    return (asked.groupBy("a", "b").cogroup(searched.groupBy("a", "b"))
            .applyInPandas(link, "id long, links long, root long"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least: float = 0.95) -> DataFrame:
    """One row per id: ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their cosine is at least ``least``. ``n_links`` counts the other ids that an id
    links with, ``component_id`` is the smallest id that links lead to (its own included), and
    ``kept`` marks the ids that are it. Vectors that are null, zero or hold null or non-finite
    components link with nothing. Rows that share an id count as one vector, the smallest usable
    one; rows without an id count as one that links with nothing. All vectors have one length.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vector = F.col("vector")
    # Two hashes of different beginnings name a vector; equal vectors meet on them.
    rows = usable_vectors(vectors, id_col, vector_col).withColumns(
        {"key": F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))}).checkpoint()
    classes = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    distinct = rows.join(classes.select(F.col("first").alias("id"), "copies"), "id").select("id", "vector", "copies")
    links = distinct_links(distinct, classes.count(), least).checkpoint()
    groups = connected_components(links.select("id", "root"))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(linked, classes["first"] == linked["id"], "left").drop("id")
             .join(groups, F.col("first") == groups["node"], "left")
             .select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "first").alias("component_id")).checkpoint())

    # Vectors with very many copies are fewer than HOT_CLASSES; their copies are named where they lie.
    is_hot = F.col("copies") * HOT_CLASSES > rows.count()
    marked = rows.select("id", "key").join(F.broadcast(named.where(is_hot).drop("copies")), "key", "left")
    found = (marked.where("component_id is not null")
             .unionByName(marked.where("component_id is null").select("id", "key")
                          .join(named.where(~is_hot).drop("copies"), "key")).drop("key"))
    own = F.col(id_col)
    return (vectors.select(own).distinct().join(found.withColumnRenamed("id", id_col), id_col, "left")
            .select(own, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", own).alias("component_id"))
            .withColumn("kept", F.coalesce(own == F.col("component_id"), F.lit(True))))
