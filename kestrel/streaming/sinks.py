"""Idempotent sinks for ``foreachBatch``.

``KeyedLogSink`` keeps the latest row per key from update-mode micro-batches. Every
micro-batch is written to its own folder named by its batch id, replaced whole if the
batch runs again after a failure, so a replay never doubles a row; readers take, per key,
the row of the highest batch. ``append_new`` appends only rows whose key is not yet in
the target, which makes a re-run batch or a later copy of a message a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedupe import latest_per_key
from kestrel.sources.files import path_exists


def _numbered_dirs(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Sub-folders of ``path`` named ``<prefix>=<n>``, by n."""
    if not path_exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            found[int(name.split("=", 1)[1])] = status.getPath().toString()
    return found


class KeyedLogSink:
    """Latest value per key over all micro-batches, stored as a log of batches.

    ``snapshot`` folds the log into one table beside it (``<path>_snapshots/through=N``);
    readers then take the latest snapshot plus only the batches after it, so reads stay
    bounded however long the stream runs. Nothing is deleted.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshots = self.path + "_snapshots"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """The latest row of each key (an empty table with ``schema`` before any batch).

        ``before`` leaves out that batch and later ones, for a batch that builds on earlier ones.
        """
        batches = {b: p for b, p in _numbered_dirs(spark, self.path, "batch").items() if before is None or b < before}
        snaps = _numbered_dirs(spark, self.snapshots, "through")
        through = max(snaps) if snaps else -1
        parts = []
        if snaps:
            parts.append(spark.read.parquet(snaps[through]).withColumn("batch", F.lit(through)))
        later = [p for b, p in sorted(batches.items()) if b > through]
        if later:
            parts.append(spark.read.option("basePath", self.path).parquet(*later))
        if not parts:
            return spark.createDataFrame([], schema)
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        cols = [c for c in log.columns if c != "batch"]
        return latest_per_key(log, self.keys, [F.col("batch")]).select(*cols)

    def maybe_snapshot(self, spark: SparkSession, schema: str, every: int = 50) -> int | None:
        """Snapshot when ``every`` or more batches were written since the last snapshot."""
        batches = _numbered_dirs(spark, self.path, "batch")
        snaps = _numbered_dirs(spark, self.snapshots, "through")
        through = max(snaps) if snaps else -1
        if sum(1 for b in batches if b > through) >= every:
            return self.snapshot(spark, schema)
        return None

    def snapshot(self, spark: SparkSession, schema: str) -> int | None:
        """Fold every batch written so far into a snapshot; returns the last batch it covers."""
        batches = _numbered_dirs(spark, self.path, "batch")
        if not batches:
            return None
        through = max(batches)
        if through in _numbered_dirs(spark, self.snapshots, "through"):
            return through
        state = self.current(spark, schema)
        state.write.mode("errorifexists").parquet(f"{self.snapshots}/through={through}")
        return through


# Key ranges listed one by one in the existence check; beyond this, one overall range.
MAX_RANGES = 1000
# Neighbouring positions of a sequence that are appended to the same file.
POSITIONS_PER_FILE = 1 << 16


def append_new(spark: SparkSession, rows: DataFrame, target: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append the rows whose key is not already in ``target`` (rows must be unique by key).

    ``keys`` ends with an ordered position (an offset); the columns before it name a
    sequence (topic and bus partition). Only the target's key columns are read, filtered
    to each sequence's position range in the batch, so with the target partitioned by the
    sequence columns the check touches only the folders and row groups that can overlap.
    A partitioned append puts neighbouring positions into one file, so the files per append
    follow from the positions and not from the number of tasks.
    """
    keys = list(keys)
    groups, last = keys[:-1], keys[-1]
    if path_exists(spark, target):
        ranges = rows.groupBy(*groups).agg(F.min(last).alias("_lo"), F.max(last).alias("_hi"))
        listed = ranges.limit(MAX_RANGES + 1).collect()
        if not listed:
            return
        if len(listed) <= MAX_RANGES:
            cond = F.lit(False)
            for r in listed:
                one = F.col(last).between(r["_lo"], r["_hi"])
                for g in groups:
                    one = one & (F.col(g) == F.lit(r[g]) if r[g] is not None else F.col(g).isNull())
                cond = cond | one
        else:
            lo_hi = ranges.agg(F.min("_lo"), F.max("_hi")).first()
            cond = F.col(last).between(lo_hi[0], lo_hi[1])
        # The batch's schema is given: a folder holding only empty appends has no file to infer from.
        existing = spark.read.schema(rows.schema).parquet(target).select(*keys).filter(cond)
        rows = rows.join(existing, keys, "left_anti")
    if partition_by:
        rows = rows.repartition(*partition_by, F.floor(F.col(last) / POSITIONS_PER_FILE))
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
