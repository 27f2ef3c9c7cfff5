"""Helpers around MLlib: vectors as arrays, exact metrics, seeded splits and samples.

Splits and samples are decided by a hash of (seed, key), so a row's side depends only on
the seed and its key, never on partitioning or row order, and no shuffle is needed.
Metrics are exact aggregates over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import running_total
from kestrel.session import new_output_dir

_VECTOR_JSON = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def hash_unit(seed: int, *keys) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def split_side(seed: int, weights: Sequence[float], names: Sequence[str], *keys) -> Column:
    """The name of the side each row falls on, by cumulative weight of its hash."""
    u = hash_unit(seed, *keys)
    total = float(sum(weights))
    expr, edge = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = (F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def hash_split(df: DataFrame, seed: int, weights: Sequence[float], *keys) -> list[DataFrame]:
    """Disjoint parts of ``df`` in the given proportions, reproducible by seed."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = df.withColumn("_side", split_side(seed, weights, names, *keys))
    return [tagged.filter(F.col("_side") == n).drop("_side") for n in names]


def stored_model(spark: SparkSession, model, path: str | None = None):
    """``model`` written to ``path`` and read back, ready to score rows.

    A freshly fitted classifier carries its training summary, and with it the session, into the
    tasks that score. Once any job has observed metrics, that session can no longer be sent. The
    stored model has the same parameters and no summary.
    """
    path = path or new_output_dir(spark, "fitted_models")
    model.write().save(path)
    return type(model).load(path)


def sparse_entries(vector_col: str) -> Column:
    """The active (index, value) pairs of an ML vector column, as an array of structs."""
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_JSON)["v"]
    dense_idx = F.sequence(F.lit(0), parsed["size"] - 1)
    indices = F.when(parsed["type"] == 1, dense_idx).otherwise(parsed["indices"])
    return F.arrays_zip(indices.alias("index"), parsed["values"].alias("value"))


def exact_auc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC area: P(score of a positive > score of a negative), ties counting one half.

    One row: positives, negatives, auc (null when a class is empty). Scores are reduced
    to (score, positives, negatives) counts and a distributed running total over them.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    cum = running_total(per_score, [F.col(score).asc()], F.col("_neg"), "_neg_through")
    agg = cum.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_through") - F.col("_neg") + F.col("_neg") / 2.0)).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
                      auc.alias("auc"))


def confusion_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Binary confusion counts with accuracy, precision, recall, F1 and class-weighted F1."""
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b)

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * precision * recall, precision + recall)
    neg_precision, neg_recall = ratio(tn, tn + fn), ratio(tn, tn + fp)
    neg_f1 = ratio(2 * neg_precision * neg_recall, neg_precision + neg_recall)
    rows = tp + fp + tn + fn
    weighted = ratio(f1 * (tp + fn) + neg_f1 * (tn + fp), rows)
    return c.select("tp", "fp", "tn", "fn", ratio(tp + tn, rows).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    weighted.alias("weighted_f1"))


def moment_rescale(col: str, from_mean: float, from_std: float, to_mean: float) -> Column:
    """Move a column's values from one distribution to another centre:
    ``(x - from_mean) / from_std * (from_mean / 4.1) + to_mean``."""
    return (F.col(col) - F.lit(from_mean)) / F.lit(from_std) * F.lit(from_mean / 4.1) + F.lit(to_mean)


def minmax_rescale(df: DataFrame, col: str, lo: float, hi: float, digits: int) -> Column:
    """``col`` mapped linearly onto [lo, hi] and rounded half to even; ``lo`` when constant."""
    mn = df.select(F.min(col)).scalar()
    mx = df.select(F.max(col)).scalar()
    scaled = F.when(mx == mn, F.lit(float(lo))).otherwise(
        F.lit(float(lo)) + (F.col(col) - mn) / (mx - mn) * F.lit(float(hi - lo)))
    return F.bround(scaled, digits)
