"""Cleaning a corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``run`` writes every stage's result and reads it again, so a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import unused_name
from kestrel.llm.decontamination import benchmark_matches
from kestrel.llm.lines import dedupe_lines
from kestrel.llm.packing import pack_documents
from kestrel.llm.queries import labelled_documents
from kestrel.llm.simhash import near_duplicates
from kestrel.llm.toxicity import fit_toxicity_model, toxicity_column
from kestrel.session import new_output_dir
from kestrel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = fit_toxicity_model(labelled_documents(docs, read_table(spark, data_dir, "labels"), "toxic"))
    return docs.where(toxicity_column(model, "text")["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    return dedupe_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the first by id and text; rows without an id stay."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    row = unused_name(docs, "row")
    rows = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), key))
    copies = near_duplicates(rows, row, shingle=4, max_bits=4).where(F.col(row) != F.col("component_id")).select(row).distinct()
    kept = rows.where(F.col(row).isNotNull()).join(copies, row, "left_anti").dropDuplicates([row])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(benchmark_matches("text", read_table(spark, data_dir, "benchmark"))) == 0)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents left, in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
