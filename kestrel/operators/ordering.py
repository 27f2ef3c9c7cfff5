"""Global order without a single-task window.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every row to
one task. The operators here sort with a range-partitioned ``orderBy`` instead, number
rows inside each sorted partition, and add the row counts of all earlier partitions,
which form a table with one row per partition and are broadcast. The sorted, numbered
table is checkpointed to the shared folder first so that a recomputation after a lost
executor cannot renumber it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _numbered_partitions(df: DataFrame, order: Sequence[Column], weight: Column | None):
    """Sorted rows tagged with their partition and their running weight inside it."""
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    sorted_df = sorted_df.withColumn("_w", w).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _INDEX_BITS)
    tagged = sorted_df.withColumn("_pid", pid)
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_run", F.sum("_w").over(within))
    # One row per partition: the weight of all partitions before it.
    totals = tagged.groupBy("_pid").agg(F.sum("_w").alias("_part"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_pid")


def global_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be total for a fixed result."""
    out = _numbered_partitions(df, order, None)
    return out.withColumn(name, (F.col("_offset") + F.col("_run")).cast("bigint")).drop(
        "_pid", "_mid", "_w", "_run", "_offset")


def running_total(df: DataFrame, order: Sequence[Column], weight: Column, name: str) -> DataFrame:
    """Add the sum of ``weight`` over all rows up to and including this one in ``order``."""
    out = _numbered_partitions(df, order, weight)
    return out.withColumn(name, (F.col("_offset") + F.col("_run")).cast("bigint")).drop(
        "_pid", "_mid", "_w", "_run", "_offset")


def average_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Rank rows on ``value`` with tied rows sharing the mean of their positions.

    rank = 1 + (rows strictly before) + (ties - 1) / 2. Rows with a null value stay
    unranked (null). The ranking runs on the distinct values with their counts, so a
    value shared by many rows costs one row, and is joined back on the value.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_ties"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    ranked = running_total(counts, [key], F.col("_ties"), "_through")
    ranked = ranked.select(
        value, (F.col("_through") - F.col("_ties") + (F.col("_ties") + 1) / 2.0).alias(name))
    return df.join(ranked, value, "left")


def top_n(df: DataFrame, n: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n; ``order`` must be total.

    Each task keeps only its best ``n`` rows before the merge (``TakeOrderedAndProject``),
    so the numbering window sees at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


PAGE_CUTS = 64
PAGE_RANGE_ROWS = 100_000


def page(df: DataFrame, offset: int, size: int, order: Sequence[Column], lead: str,
         name: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` in ``order`` with their 1-based position.

    ``order`` starts with the column ``lead``, ascending and without nulls. For a deep page the rows
    up to each of some of its values are counted, and only the range of values that holds the page
    is looked at again, until few rows come before the page. So a deep page sorts little more than
    the first one.
    """
    skipped, rows = 0, None
    while offset - skipped > PAGE_RANGE_ROWS:
        rows = df.count() if rows is None else rows
        if not rows:
            break
        shares = [i / PAGE_CUTS for i in range(1, PAGE_CUTS)]
        cuts = sorted(set(df.select(F.percentile_approx(lead, shares)).first()[0]))
        until = df.agg(*[F.count_if(F.col(lead) <= cut) for cut in cuts]).first()
        first = [(cut, n) for cut, n in zip(cuts, until) if skipped + n <= offset]
        last = [(cut, n) for cut, n in zip(cuts, until) if skipped + n >= offset + size]
        inside = (last[0][1] if last else rows) - (first[-1][1] if first else 0)
        if inside == rows:
            break
        if last:
            df = df.filter(F.col(lead) <= last[0][0])
        if first:
            df, skipped = df.filter(F.col(lead) > first[-1][0]), skipped + first[-1][1]
        rows = inside
    head = top_n(df, offset + size - skipped, order, name)
    return head.filter(F.col(name) > offset - skipped).withColumn(name, (F.col(name) + skipped).cast("bigint"))
