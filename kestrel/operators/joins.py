"""Join helpers: broadcast only behind a size check, null-safe and presence-flagged joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is left to the planner (sort-merge or AQE's runtime choice).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound known without running a job (for example a table
    generated from a fixed list); otherwise the rows are counted, so use this on
    dimension tables only. Above the bound the planner keeps a shuffled join.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def outer_join_indicator(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` with ``side`` = left_only, right_only or both.

    Presence is taken from a flag carried by each side, never from key nullness.
    """
    keys = list(keys)
    lf = left.withColumn("_in_left", F.lit(True))
    rf = right.withColumn("_in_right", F.lit(True))
    joined = lf.join(rf, keys, "full")
    side = (F.when(F.col("_in_left") & F.col("_in_right"), "both")
            .when(F.col("_in_left"), "left_only").otherwise("right_only"))
    return joined.withColumn("side", side).drop("_in_left", "_in_right")


def dealt_join(left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 20_000) -> DataFrame:
    """Inner many-to-many join on ``keys`` that splits the keys with very many rows.

    The rows of such a key are dealt by their hash to blocks of about ``block_rows`` on either side,
    and every block of one side meets every block of the other under a key of its own. So no task
    has to pair more than two blocks, however active one customer or user is. Each side's crowded
    keys are fewer than its rows / ``block_rows``, which is what gets broadcast. Null keys match nothing.
    """
    keys = list(keys)

    def crowded(side: DataFrame, name: str) -> DataFrame:
        return (side.groupBy(*keys).count().where(F.col("count") > block_rows)
                .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias(name)))

    parts = crowded(left, "_lefts").join(crowded(right, "_rights"), keys, "full")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        def blocks(name: str) -> Column:
            return F.coalesce(F.col(f"{name}s"), F.lit(1))

        return (side.join(F.broadcast(parts), keys, "left")
                .withColumn(own, F.pmod(F.xxhash64(*side.columns), blocks(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), blocks(other) - 1)))
                .drop("_lefts", "_rights"))

    return (dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), [*keys, "_left", "_right"])
            .drop("_left", "_right"))
