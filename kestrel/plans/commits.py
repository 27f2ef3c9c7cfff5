"""Reports over the commit records that table writes leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

RECORD_DDL = ("commitInfo struct<timestamp: bigint, operation: string>, "
              "add struct<path: string, size: bigint, stats: string>, remove struct<path: string, size: bigint>")


def table_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version of each written table: what it added and removed, and what is left.

    Rows are known only for files with statistics; ``files_without_rows`` counts the files
    added without. A removed file takes with it the rows it was added with.
    """
    records = (read_table(spark, data_dir, "table_commits").distinct()
               .select("table_name", "version", F.from_json("record", RECORD_DDL).alias("r"))
               .select("table_name", "version", "r.*"))
    files = records.where("add is not null or remove is not null").select(
        "table_name", "version", F.coalesce("add.path", "remove.path").alias("path"),
        F.when(F.col("add").isNotNull(), 1).otherwise(-1).alias("sign"),
        F.coalesce("add.size", "remove.size").alias("bytes"),
        F.get_json_object("add.stats", "$.numRecords").cast("bigint").alias("rows"))
    of_file = Window.partitionBy("table_name", "path")
    files = files.withColumn("rows", F.max("rows").over(of_file))
    added, removed = F.col("sign") == 1, F.col("sign") == -1
    changes = files.groupBy("table_name", "version").agg(
        F.count_if(added).alias("files_added"), F.count_if(removed).alias("files_removed"),
        *[F.coalesce(F.sum(F.when(side, F.col(what))), F.lit(0)).alias(f"{what}_{name}")
          for what in ("rows", "bytes") for name, side in (("added", added), ("removed", removed))],
        F.count_if(added & F.col("rows").isNull()).alias("files_without_rows"))
    versions = records.groupBy("table_name", "version").agg(
        F.max("commitInfo.operation").alias("operation"),
        F.timestamp_millis(F.max("commitInfo.timestamp")).alias("committed_at"))
    so_far = Window.partitionBy("table_name").orderBy("version")
    counts = [c for c in changes.columns if c not in ("table_name", "version")]
    return (versions.join(changes, ["table_name", "version"], "left").fillna(0, counts)
            .withColumns({f"live_{what}": F.sum(F.col(f"{what}_added") - F.col(f"{what}_removed")).over(so_far)
                          for what in ("files", "rows", "bytes")}))
