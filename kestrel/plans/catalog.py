"""Catalog report: every table of a data folder with its row count and column layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import SHOP_TABLES, read_table


def catalog_report(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """One row per top-level column of each table: position, Spark type and table row count.

    Column layouts come from the Parquet footers; the row counts of all tables are one
    union of per-table global counts, computed in a single job. Stored wall-clock
    timestamps are reported as ``timestamp``, the type every job reads them as.
    """
    tables = list(tables or SHOP_TABLES)
    frames = {t: read_table(spark, data_dir, t) for t in tables}
    layout = spark.createDataFrame(
        [(t, f.name, i + 1, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
         for t, df in frames.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, position int, data_type string")
    counts = reduce(DataFrame.unionAll, [
        df.select(F.lit(t).alias("table_name"), F.count("*").alias("row_count")) for t, df in frames.items()
    ])
    return layout.join(F.broadcast(counts), "table_name")
