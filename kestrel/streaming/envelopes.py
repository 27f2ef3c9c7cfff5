"""Streaming ingest of message envelopes, and hourly event counts over the decoded stream.

Ingest decodes each micro-batch, keeps one row per (topic, partition, offset), and
appends only messages not yet in the decoded or quarantine table, so a restart that
replays a batch, or a copy delivered in a later batch, writes nothing twice. The hourly
counts job reads the decoded table as a stream: copies are already gone there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.envelopes import (DECODED_COLUMNS, ENVELOPE_DDL, MESSAGE_KEY, distinct_messages,
                                      parse_envelopes, split_parsed)
from kestrel.streaming.sinks import KeyedLogSink, append_new

DECODED_DDL = ("topic string, partition int, offset bigint, arrival_ts timestamp, user_id string, "
               "event_name string, event_ts timestamp, device string, traffic_source string, city string, "
               "state string, revenue double, item_count int")
COUNT_WATERMARK = "4 days"
PER_USER_SCHEMA = "hour_start timestamp, event_name string, user_id string, events bigint"


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_envelope_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Decode newly landed envelopes into ``out/events``; invalid ones into ``out/quarantine``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Both tables, and the look for messages that are already there, read the same parse.
        messages = parse_envelopes(distinct_messages(batch)).persist()
        decoded, quarantined = split_parsed(messages)
        # Both tables are partitioned by topic and bus partition, the sequence of the offsets.
        append_new(batch.sparkSession, decoded.select(*DECODED_COLUMNS), f"{out}/events", MESSAGE_KEY,
                   partition_by=["topic", "partition"])
        append_new(batch.sparkSession, quarantined, f"{out}/quarantine", MESSAGE_KEY,
                   partition_by=["topic", "partition"])
        messages.unpersist()

    stream = (spark.readStream.schema(ENVELOPE_DDL).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    _run(stream.writeStream.foreachBatch(ingest), checkpoint)


def decoded_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DECODED_DDL).parquet(f"{out}/events").select(*DECODED_COLUMNS)


def hourly_user_counts(events: DataFrame) -> DataFrame:
    """Events per (hour, event name, user); a stream carries a watermark on event time."""
    if events.isStreaming:
        events = events.withWatermark("event_ts", COUNT_WATERMARK)
    return events.groupBy(F.window("event_ts", "1 hour").alias("w"), "event_name", "user_id").agg(
        F.count("*").alias("events")).select(F.col("w.start").alias("hour_start"), "event_name",
                                             "user_id", "events")


def hourly_event_counts(per_user: DataFrame) -> DataFrame:
    """Events and distinct users per (hour, event name) from per-user hourly counts."""
    return per_user.groupBy("hour_start", "event_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("*").alias("users"))


def run_event_counts(spark: SparkSession, decoded_out: str, out: str, checkpoint: str) -> None:
    """Fold newly decoded events into per-user hourly counts at ``out``."""
    stream = spark.readStream.schema(DECODED_DDL).parquet(f"{decoded_out}/events")
    sink = KeyedLogSink(out, ["hour_start", "event_name", "user_id"])
    _run(hourly_user_counts(stream).writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    sink.maybe_snapshot(spark, PER_USER_SCHEMA)


def event_count_table(spark: SparkSession, out: str) -> DataFrame:
    per_user = KeyedLogSink(out, ["hour_start", "event_name", "user_id"]).current(spark, PER_USER_SCHEMA)
    return hourly_event_counts(per_user)
