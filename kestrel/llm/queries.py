"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import benchmark_matches
from kestrel.llm.filter_audit import audit_filters, mark_repeats
from kestrel.llm.language import fit_language_model, language_column
from kestrel.llm.lines import dedupe_lines
from kestrel.llm.near_vectors import near_duplicate_vectors
from kestrel.llm.neighbours import nearest_neighbours
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import fit_quality_model, quality_column
from kestrel.llm.simhash import near_duplicates
from kestrel.llm.substrings import dedupe_substrings
from kestrel.llm.toxicity import fit_toxicity_model, toxicity_column
from kestrel.sources.tables import read_table


def is_held_out() -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Documents to learn from with one label each (1 if an id's labels differ)."""
    known = (labels.where(~is_held_out() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias(label)))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), language_column(model, "text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 4-word SimHash fingerprints chain within 4 bits."""
    return (near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the labelled examples that speak for the score."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(labelled_documents(docs, read_table(spark, data_dir, "labels"), "toxic"))
    found = toxicity_column(model, "text").alias("found")
    return (docs.select("doc_id", is_held_out().alias("held_out"), found)
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.neighbours", "found.cosines"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(labelled_documents(docs, read_table(spark, data_dir, "labels"), "quality"))
    return (docs.select("doc_id", is_held_out().alias("held_out"), quality_column(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row per document and item."""
    found = benchmark_matches("text", read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", F.inline(found))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest after the passages of 50 or more words that an earlier one has are gone."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return dedupe_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove from each source, in every order of applying them.

    The filters drop documents that are short (A), repeat their words (B), are written in
    capitals (C), hold symbols of markup or code (D) or copy an earlier document (E).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "source", text.alias("text"), words.alias("words"))
            .select("doc_id", "source", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                    F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
                    F.length("text").alias("n_chars"), F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
                    F.col("text").rlike("[#$%&*|]").alias("symbols")))
    labels = (read_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    return audit_filters(
        mark_repeats(docs, "doc_id", "digest").join(labels, "doc_id", "left"),
        {"A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
         "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"), "D": F.col("symbols"), "E": F.col("is_repeat")},
        part=F.col("source"), marks={"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings that chain through a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
