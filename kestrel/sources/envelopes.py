"""Message-bus envelopes: decode to typed clickstream events, quarantine what cannot be decoded.

An envelope is (key, value, topic, partition, offset, timestamp) with the event as UTF-8
JSON in ``value``; (topic, partition, offset) names a message and repeated deliveries are
exact copies. A message is valid when its value is valid UTF-8 holding one JSON object
with a string ``user_id``, a string ``event_name`` and an integer ``event_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_DDL = "key binary, offset bigint, partition int, timestamp bigint, topic string, value binary"

MESSAGE_KEY = ["topic", "partition", "offset"]

DECODED_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "user_id", "event_name", "event_ts",
                   "device", "traffic_source", "city", "state", "revenue", "item_count"]


_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_type(value: F.Column, path: str) -> F.Column:
    """The JSON type at ``path`` (STRING, BIGINT, DECIMAL(..), VOID for null, ...)."""
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """The decoded ``event`` of each envelope of a batch or a stream, or its ``raw_value`` without one.

    Each value is parsed once into a VARIANT, which keeps every JSON value's own type, so
    a number where a string is required, or a fraction where an integer is, is rejected
    rather than converted.
    """
    text = F.col("value").cast("string")
    parsed = (envelopes.withColumn("_text", text)
              .withColumn("_trimmed", F.btrim(F.col("_text"), F.lit(" \t\n\r")))
              .withColumn("_v", F.try_parse_json(F.col("_text"))))
    v = F.col("_v")
    valid = (F.col("value").isNotNull()
             & F.is_valid_utf8(F.col("_text"))
             # One value that is braced is an object; the array length tells two in a row apart.
             & (F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit("]"))) == 1)
             & F.col("_trimmed").startswith("{") & F.col("_trimmed").endswith("}") & v.isNotNull()
             & (_json_type(v, "$.user_id") == "STRING")
             & (_json_type(v, "$.event_name") == "STRING")
             & _json_type(v, "$.event_timestamp").isin(_INTEGER_TYPES))
    parsed = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))

    def get(path: str, type_: str) -> F.Column:
        return F.try_variant_get(v, path, type_)

    event = F.struct(
        F.timestamp_millis("timestamp").alias("arrival_ts"),
        get("$.user_id", "string").alias("user_id"), get("$.event_name", "string").alias("event_name"),
        F.timestamp_micros(get("$.event_timestamp", "bigint")).alias("event_ts"),
        get("$.device", "string").alias("device"), get("$.traffic_source", "string").alias("traffic_source"),
        get("$.geo.city", "string").alias("city"), get("$.geo.state", "string").alias("state"),
        get("$.ecommerce.purchase_revenue_in_usd", "double").alias("revenue"),
        F.coalesce(F.array_size(get("$.items", "array<variant>")), F.lit(0)).cast("int").alias("item_count"),
    )
    return parsed.select(*MESSAGE_KEY, "timestamp", F.when(F.col("_valid"), event).alias("event"),
                         F.when(~F.col("_valid"), F.col("value")).alias("raw_value"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded events, quarantined messages) of parsed envelopes."""
    return (parsed.filter(F.col("event").isNotNull()).select(*MESSAGE_KEY, "event.*"),
            parsed.filter(F.col("event").isNull()).select(*MESSAGE_KEY, "timestamp", "raw_value"))


def split_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded events, quarantined messages) of a batch or a stream of envelopes."""
    return split_parsed(parse_envelopes(envelopes))


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are exact copies, so a
    hash ``distinct`` of the rows gives one row per message."""
    return envelopes.distinct()
