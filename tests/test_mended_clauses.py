"""Values that are easily lost: empty text, blanks, time zones, entities, two objects in one message."""

import datetime as dt
import json

from pyspark.sql import functions as F

from kestrel.functions import dates
from kestrel.functions.text import html_to_text
from kestrel.operators.ml import hash_unit
from kestrel.plans.commits import table_history_report
from kestrel.sources.envelopes import split_envelopes
from kestrel.sources.files import read_csv, write_csv


def test_csv_keeps_empty_text_and_blanks(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, " lead"), (4, "trail "), (5, 'a "q", b\nc')]
    table = spark.createDataFrame(rows, "id int, text string")
    write_csv(table, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), "id int, text string").collect())) == rows


def test_wall_clock_does_not_depend_on_the_zone_of_the_process(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        value = spark.range(1).select(F.unix_micros(dates.wall_clock(dt.datetime(2026, 2, 1)))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert value == 1769904000_000000


def test_references_are_decoded_once(spark):
    # Made-up fragments with NUL characters and references that name parts of references.
    rows = [("a\0b\0c", "a\0b\0c"), ("&#38;lt; &amp;gt;", "&lt; &gt;"), ("&#x41;&lt;&#66;", "A<B"), ("x", "x")]
    table = spark.createDataFrame(rows, "html string, text string")
    assert [r.found for r in table.select(html_to_text("html").alias("found")).collect()] == [r[1] for r in rows]


def test_two_objects_in_one_message_are_quarantined(spark):
    event = json.dumps({"user_id": "u", "event_name": "browse", "event_timestamp": 1})
    rows = [(b"k", i, 0, 0, "t", value.encode()) for i, value in enumerate([event, f"{event} {event}", f" {event}\n"])]
    table = spark.createDataFrame(rows, "key binary, offset long, partition int, timestamp long, topic string, value binary")
    good, bad = split_envelopes(table)
    assert sorted(r.offset for r in good.collect()) == [0, 2] and [r.offset for r in bad.collect()] == [1]


def test_sampling_hash_is_fair(spark):
    lowest = spark.range(2_000_000).orderBy(hash_unit(42, "id"), "id").limit(2000)
    assert 0.45 < lowest.agg(F.avg("id")).first()[0] / 2_000_000 < 0.55


def test_history_totals(spark, mid_dir):
    rows = table_history_report(spark, mid_dir).collect()
    assert rows and all(r.live_files >= 0 and r.live_bytes >= 0 for r in rows)
    assert all(r.live_files == r.files_added for r in rows if r.version == 0)
