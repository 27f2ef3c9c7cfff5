"""Batch decoding of message envelopes into the decoded events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_output_dir
from kestrel.sources.envelopes import ENVELOPE_DDL, distinct_messages, split_envelopes
from kestrel.sources.tables import read_table


def decode_envelopes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Decode distinct envelopes; write decoded events and quarantined messages side by side.

    Writes ``<table_dir>/events`` and ``<table_dir>/quarantine``; returns the events table.
    Valid plus quarantined messages equal the distinct messages.
    """
    out = table_dir or new_output_dir(spark, "decoded_envelopes")
    messages = distinct_messages(read_table(spark, data_dir, "event_envelopes", ENVELOPE_DDL))
    # Decode once: both outputs come from the same materialised parse.
    messages = messages.checkpoint(eager=True)
    decoded, quarantined = split_envelopes(messages)
    decoded.write.mode("errorifexists").parquet(f"{out}/events")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")
