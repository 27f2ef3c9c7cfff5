"""How corpus filters interact: what each one removes in every order of application.

A document fails a set of filters, and in any order the first of that set removes it. Orders
are ranked lexicographically (their Lehmer rank), so all orders that begin alike are neighbours:
a removal at some step covers a few intervals of ranks. Documents are therefore counted once per
set of failed filters, each count is added where an interval begins and taken off where it ends,
and a running sum over the ranks gives the removals of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(failed set as bits, step, first rank, rank after the last) of every removal.

    A removal at a step needs an order that begins with filters the document passes, then one
    that it fails. The orders with one such beginning are consecutive.
    """
    n = len(filters)
    rank = {order: i for i, order in enumerate(permutations(range(n)))}
    out = []
    for step in range(1, n + 1):
        width = factorial(n - step)
        for order, first in rank.items():
            if first % width == 0:
                passed, failed = order[:step - 1], order[step - 1]
                out += [(mask, step, first, first + width) for mask in range(1 << n)
                        if mask >> failed & 1 and not any(mask >> i & 1 for i in passed)]
    return out


def failed_sets(docs: DataFrame, conditions: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """Documents per ``part`` and ``failed`` set (bit i: the i-th condition holds), with the sums of the marks."""
    bits = [F.when(holds, 1 << i).otherwise(0) for i, holds in enumerate(conditions.values())]
    return (docs.select(F.coalesce(part, F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"),
                        *[F.coalesce(x.cast("long"), F.lit(0)).alias(name) for name, x in marks.items()])
            .groupBy("part", "failed").agg(F.count("*").alias("docs"), *[F.sum(x).alias(x) for x in marks]))


def audit_filters(docs: DataFrame, conditions: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``conditions`` maps one-letter filter names to what makes a document fail; null counts as
    passed. ``marks`` are 0/1 columns of which the removed documents are counted too, as
    ``<mark>_lost``; null counts as 0. The other counts are ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail the filter, removed earlier), ``unique_fails`` (fail no other
    filter) and ``shapley`` (removed by the filter, summed over all orders). A null part
    counts as the empty string. An empty table gives no rows. All orders are listed, so use it
    for few filters.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    filters = "".join(conditions)
    sums = ["docs", *marks]
    sets = failed_sets(docs, conditions, part, marks).checkpoint()  # at most 2 ** len(filters) rows per part

    spans = F.broadcast(spark.createDataFrame(removal_intervals(filters), "failed int, step int, first int, after int"))
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("after").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (sets.join(spans, "failed").select("part", "step", ends.alias("end"), *sums)
               .groupBy("part", "step", F.col("end.rank").alias("rank"))
               .agg(*[F.sum(F.col(x) * F.col("end.sign")).alias(x) for x in sums]))

    def fails(i: int, mask: int) -> Column:
        """Documents whose failed set is ``1 << i`` as far as ``mask`` looks."""
        return F.sum(F.when(F.col("failed").bitwiseAND(mask) == 1 << i, F.col("docs")).otherwise(0))

    n = len(filters)
    totals = sets.groupBy("part").agg(F.sum("docs").alias("total"),
                                      F.array(*[fails(i, 1 << i) for i in range(n)]).alias("fails"),
                                      F.array(*[fails(i, (1 << n) - 1) for i in range(n)]).alias("only"))
    orders = F.array(*[F.lit("".join(x)) for x in permutations(filters)])
    steps = (totals.select("*", F.posexplode(orders).alias("rank", "filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")))

    so_far = Window.partitionBy("part", "step").orderBy("rank")
    this_far = Window.partitionBy("part", "rank").orderBy("step")
    removed = (steps.join(changes, ["part", "step", "rank"], "left")
               .withColumns({x: F.sum(F.coalesce(x, F.lit(0))).over(so_far) for x in sums}))
    place = F.instr(F.lit(filters), F.col("filter"))
    return removed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("docs").over(this_far)).alias("kept"),
        F.col("docs").alias("removed"), (F.element_at("fails", place) - F.col("docs")).alias("redundant"),
        F.element_at("only", place).alias("unique_fails"), *[F.col(x).alias(f"{x}_lost") for x in marks],
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"))


def mark_repeats(rows: DataFrame, id_col: str, content: str) -> DataFrame:
    """``rows`` with ``is_repeat``: a smaller id has the same content. Nulls in either repeat nothing.

    ``content`` is best a digest. The first id of each is joined on content and id together, so
    content that a third of the rows share still spreads over all tasks.
    """
    first = (rows.where(F.col(id_col).isNotNull()).groupBy(content).agg(F.min(id_col).alias(id_col))
             .withColumn("_first", F.lit(True)))
    return (rows.join(first, [id_col, content], "left")
            .withColumn("is_repeat", F.col("_first").isNull() & F.col(id_col).isNotNull() & F.col(content).isNotNull())
            .drop("_first"))
