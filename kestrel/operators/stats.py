"""Exact order statistics and frequency summaries that scale past one task.

Exact percentiles are computed from (value, count) pairs: map-side combined counts of
each distinct value, a distributed running total over them (``ordering.running_total``)
and one aggregate that picks the values around each interpolation point. No group's
values are ever buffered together, so a group holding a third of all rows is fine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.ordering import running_total


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per group (or overall).

    For n non-null values sorted ascending, percentile q is the value at 0-based position
    (n - 1) * q, interpolated between the two closest ranks. Groups without a non-null
    value produce no row. Output: ``keys`` followed by one double column per name.
    """
    keys = list(keys)
    group = keys or ["_g"]
    base = df if keys else df.withColumn("_g", F.lit(0))
    v = F.col(value)
    counts = base.filter(v.isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    order = [F.col(k).asc_nulls_first() for k in group] + [v.asc()]
    cum = running_total(counts, order, F.col("_c"), "_through")
    spans = cum.groupBy(*group).agg(
        F.min(F.col("_through") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    spans = broadcast_if_small(spans).select(*[F.col(k).alias(f"_s_{k}") for k in group], "_start", "_n")
    cond = F.lit(True)
    for k in group:
        cond = cond & cum[k].eqNullSafe(spans[f"_s_{k}"])
    located = cum.join(spans, cond).withColumn("_last", F.col("_through") - F.col("_start"))
    def holds(i: Column) -> Column:
        # The value whose run of equal values covers 0-based position i.
        return (F.col("_last") - F.col("_c") <= i) & (i < F.col("_last"))

    aggs = []
    for q, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(holds(lo), v.cast("double"))).alias(f"_{name}_lo"),
                 F.max(F.when(holds(hi), v.cast("double"))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    picked = located.groupBy(*group).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in names:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def exact_median(df: DataFrame, value: str, name: str = "median", keys: Sequence[str] = ()) -> DataFrame:
    """Exact median (mean of the two middle values for an even count)."""
    return exact_percentiles(df, value, [0.5], [name], keys)


def all_modes(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every most frequent non-null value per group, sorted, with the top count.

    Output: ``keys``, ``modes`` (array), ``mode_count``.
    """
    keys = list(keys)
    group = keys or ["_g"]
    base = df if keys else df.withColumn("_g", F.lit(0))
    counts = base.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    # Keep, per group, the values reaching the group's largest count: (count, value) pairs
    # are reduced with a running maximum, so no group is gathered whole.
    top = counts.groupBy(*group).agg(F.max("_c").alias("mode_count"))
    top = broadcast_if_small(top)
    winners = counts.join(top, [*group]).filter(F.col("_c") == F.col("mode_count"))
    out = winners.groupBy(*group, "mode_count").agg(F.array_sort(F.collect_list(value)).alias("modes"))
    return out.select(*keys, "modes", "mode_count")


def value_shares(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per key value with its share of all rows (nulls form their own value)."""
    counts = df.groupBy(key).agg(F.count("*").alias(count_name))
    total = df.select(F.count("*")).scalar()
    return counts.withColumn("share", F.col(count_name) / total)
