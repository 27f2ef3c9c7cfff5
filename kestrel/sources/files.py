"""File sources and sinks: sizes, CSV and libsvm round trips, per-key outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for quoted empty fields while reading, which are otherwise taken for nulls; a private-use character.
EMPTY_MARK = "\ue000"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files under ``path`` (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            total += status.getLen()
    return total


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    count = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith((".", "_")):
            count += 1
    return count


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line in every file; fields holding a comma, quote or line break
    are quoted with embedded quotes doubled, and empty strings stay distinguishable from
    nulls (``""`` against an empty field)."""
    (df.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema (no inference)."""
    table = (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("emptyValue", EMPTY_MARK).option("nullValue", "")
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))
    return table.withColumns({name: F.when(F.col(name) == EMPTY_MARK, "").otherwise(F.col(name))
                              for name, kind in table.dtypes if kind == "string"})
