"""Streaming jobs over social posts: hashtag windows and their top 10, word counts, keyword filter.

Posts arrive as Parquet files in arrival order. Event time is ``posted_at``; a watermark
bounds how late a post may be and how long de-duplication state is kept (a repeated
post_id counts once). Each job runs incrementally (``availableNow``): it processes what
has landed, records progress in its checkpoint and stops; the next run resumes there.
The transforms also accept a batch DataFrame, which is how they are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.streaming.sinks import KeyedLogSink

POSTS_DDL = ("post_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, author string, "
             "lang string, text string")

WATERMARK = "3 hours"
KEYWORDS = ["#dealweek", "mattress"]


def read_post_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(POSTS_DDL).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def unique_posts(posts: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Posts with an event-time column, each post_id once (within the watermark when streaming)."""
    timed = posts.withColumn("event_time", F.col("posted_at").cast("timestamp"))
    if posts.isStreaming:
        return timed.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["post_id"])
    return timed.dropDuplicates(["post_id"])


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: tokens split on single spaces, starting with '#',
    longer than one character, lower-cased, trailing punctuation kept."""
    tokens = posts.select("event_time", F.explode(F.split("text", " ", -1)).alias("token"))
    return tokens.filter(F.col("token").startswith("#") & (F.length("token") > 1)).select(
        "event_time", F.lower("token").alias("tag"))


def hashtag_window_counts(posts: DataFrame) -> DataFrame:
    """Hashtag counts in 20-second windows starting every 10 seconds (epoch aligned)."""
    tags = hashtags(unique_posts(posts))
    counts = tags.groupBy(F.window("event_time", "20 seconds", "10 seconds").alias("w"), "tag").agg(
        F.count("*").alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "tag", "count")


def word_window_counts(posts: DataFrame) -> DataFrame:
    """Words (split on single spaces, exactly as written) per 10-second tumbling window."""
    words = unique_posts(posts).select("event_time", F.explode(F.split("text", " ", -1)).alias("word"))
    counts = words.groupBy(F.window("event_time", "10 seconds").alias("w"), "word").agg(
        F.count("*").alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), "word", "count")


def keyword_posts(posts: DataFrame, keywords=None) -> DataFrame:
    """Posts whose lower-cased text contains a tracked keyword, with the keywords found."""
    keywords = list(keywords or KEYWORDS)
    lowered = F.lower("text")
    found = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(lowered, k))
    return unique_posts(posts).withColumn("matched", found).filter(F.size("matched") > 0).select(
        "post_id", F.col("posted_at").cast("timestamp").alias("posted_at"), "author", "text", "matched")


def top_tags(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used tags of each window, ties by tag (a window holds few tags)."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "window_start", "rank", "tag", "count")


COUNT_SCHEMA = "window_start timestamp, window_end timestamp, tag string, count bigint"
WORD_SCHEMA = "window_start timestamp, word string, count bigint"
TOP_SCHEMA = "window_start timestamp, rank int, tag string, count bigint"


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_hashtag_windows(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Process newly landed posts into the hashtag window counts table at ``out``."""
    counts = hashtag_window_counts(read_post_stream(spark, source, files_per_batch))
    sink = KeyedLogSink(out, ["window_start", "tag"])
    _run(counts.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    sink.maybe_snapshot(spark, COUNT_SCHEMA)


def hashtag_window_table(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLogSink(out, ["window_start", "tag"]).current(spark, COUNT_SCHEMA)


def run_hashtag_top10(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Keep the top 10 of every window up to date.

    Counts only grow. So a tag of the new top 10 was either counted again in this batch or stood in
    the window's top 10 before, and a batch needs no more than its own counts and the earlier top
    rows of the windows it touches.
    """
    sink = KeyedLogSink(out, ["window_start", "rank"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        first, last = batch.agg(F.min("window_start"), F.max("window_start")).first()
        before = sink.current(batch.sparkSession, TOP_SCHEMA, before=batch_id).where(F.col("window_start").between(first, last))
        still = (before.join(batch.select("window_start").distinct(), "window_start", "left_semi")
                 .join(batch, ["window_start", "tag"], "left_anti"))
        columns = ["window_start", "tag", "count"]
        sink.write(top_tags(batch.select(*columns).unionByName(still.select(*columns))), batch_id)
        batch.unpersist()

    counts = hashtag_window_counts(read_post_stream(spark, source, files_per_batch))
    _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    sink.maybe_snapshot(spark, TOP_SCHEMA)


def hashtag_top10_table(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLogSink(out, ["window_start", "rank"]).current(spark, TOP_SCHEMA).select("window_start", "rank", "tag", "count")


def run_word_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                    files_per_batch: int = 1) -> None:
    counts = word_window_counts(read_post_stream(spark, source, files_per_batch))
    sink = KeyedLogSink(out, ["window_start", "word"])
    _run(counts.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    sink.maybe_snapshot(spark, WORD_SCHEMA)


def word_count_table(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLogSink(out, ["window_start", "word"]).current(spark, WORD_SCHEMA)


def run_keyword_filter(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_batch: int = 1, keywords=None) -> None:
    """Append passing posts to the Parquet table at ``out`` (exactly once via the checkpoint)."""
    passing = keyword_posts(read_post_stream(spark, source, files_per_batch), keywords)
    _run(passing.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def keyword_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
