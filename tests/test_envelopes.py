import json

import pytest

from kestrel.plans import envelopes, envelopes_sql
from kestrel.sources.envelopes import ENVELOPE_DDL, split_envelopes
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_decode_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(envelopes.decode_envelopes(spark, d), d, envelopes_sql.DECODE_ENVELOPES_SQL)


def test_valid_plus_quarantined_is_all_distinct(spark, mid_dir, tmp_path):
    out = str(tmp_path / "dec")
    envelopes.decode_envelopes(spark, mid_dir, out)
    good = spark.read.parquet(f"{out}/events").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    distinct = spark.read.parquet(f"{mid_dir}/event_envelopes.parquet").dropDuplicates(
        ["topic", "partition", "offset"]).count()
    assert good + bad == distinct and bad > 0


def test_odd_messages(spark):
    # Made-up messages for the test: valid, truncated, not an object, missing fields, bad UTF-8.
    ok = {"user_id": "u1", "event_name": "home", "event_timestamp": 1700000000000000, "ecommerce": {},
          "app_version": "9"}
    rows = [
        (b"u1", 1, 0, 1, "t", json.dumps(ok).encode()),
        (b"u1", 2, 0, 1, "t", b'{"user_id": "u1", "event_name": "home", "event_ti'),
        (b"u1", 3, 0, 1, "t", b'[{"user_id": "u1"}]'),
        (None, 4, 0, 1, "t", b'{"event_name": "heartbeat"}'),
        (b"u1", 5, 0, 1, "t", b'\xff\xfe{"user_id": "u1"}'),
        (b"u1", 6, 0, 1, "t", None),
        (b"u1", 7, 0, 1, "t", b'{"user_id": "u1", "event_name": "x", "event_timestamp": 1.5}'),
        (b"u1", 8, 0, 1, "t", b'{"user_id": 5, "event_name": "x", "event_timestamp": 17}'),
        (b"u1", 9, 0, 1, "t", b'{"user_id": "u1", "event_name": "x", "event_timestamp": "17"}'),
        (b"u1", 10, 0, 1, "t", b'{"user_id": "u1", "event_name": "x", "event_timestamp": 17} extra'),
        (b"u1", 11, 0, 1, "t", b' {"user_id": "u2", "event_name": "x", "event_timestamp": 17, "items": [{}, {}]}\n'),
    ]
    df = spark.createDataFrame(rows, ENVELOPE_DDL)
    good, bad = split_envelopes(df)
    assert sorted(r.offset for r in good.collect()) == [1, 11]
    assert sorted(r.offset for r in bad.collect()) == [2, 3, 4, 5, 6, 7, 8, 9, 10]
    rows = {r.offset: r for r in good.collect()}
    assert rows[1].item_count == 0 and rows[1].revenue is None
    assert rows[11].item_count == 2 and rows[11].user_id == "u2"
