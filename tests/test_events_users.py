import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog, events, events_sql, users
from kestrel.operators.ordering import page
from kestrel.sources.files import data_file_count
from tests.oracle import assert_matches_sql

CASES = [
    (events.load_event_history, events_sql.LOAD_EVENT_HISTORY_SQL),
    (events.compact_event_files, events_sql.COMPACT_EVENT_FILES_SQL),
    (events.weekly_hour_profile, events_sql.WEEKLY_HOUR_PROFILE_SQL),
    (events.event_name_shares, events_sql.EVENT_NAME_SHARES_SQL),
    (events.user_first_last_values, events_sql.USER_FIRST_LAST_VALUES_SQL),
    (events.top_items_per_state, events_sql.TOP_ITEMS_PER_STATE_SQL),
    (events.event_repeat_report, events_sql.EVENT_REPEAT_REPORT_SQL),
    (events.daily_funnel_counts, events_sql.DAILY_FUNNEL_COUNTS_SQL),
    (events.event_page, events_sql.EVENT_PAGE_SQL),
    (events.delete_bot_events, events_sql.DELETE_BOT_EVENTS_SQL),
    (events.state_split_sink, events_sql.STATE_SPLIT_SINK_SQL),
    (events.spend_pivot_table, events_sql.SPEND_PIVOT_TABLE_SQL),
    (events.user_sessions, events_sql.USER_SESSIONS_SQL),
    (events.channel_attribution, events_sql.CHANNEL_ATTRIBUTION_SQL),
    (users.user_version_history, events_sql.USER_VERSION_HISTORY_SQL),
    (users.upsert_users, events_sql.UPSERT_USERS_SQL),
    (users.normalize_user_emails, events_sql.NORMALIZE_USER_EMAILS_SQL),
    (users.assign_user_keys, events_sql.ASSIGN_USER_KEYS_SQL),
    (users.user_source_union, events_sql.USER_SOURCE_UNION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_catalog_report_matches_parquet_footers(spark, mid_dir):
    rows = catalog.catalog_report(spark, mid_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert len(by_table) == 12
    for table, cols in by_table.items():
        meta = pq.read_metadata(f"{mid_dir}/{table}.parquet")
        names = [c.column_name for c in sorted(cols, key=lambda c: c.position)]
        assert names == pq.read_schema(f"{mid_dir}/{table}.parquet").names
        assert {c.row_count for c in cols} == {meta.num_rows}


def test_compaction_file_count(spark, mid_dir, tmp_path):
    out = str(tmp_path / "compacted")
    events.compact_files(spark, f"{mid_dir}/shop_events.parquet", out)
    assert data_file_count(spark, out) <= 2


def test_upsert_is_idempotent(spark, mid_dir):
    current = spark.read.parquet(f"{mid_dir}/user_profiles.parquet")
    batch = spark.read.parquet(f"{mid_dir}/user_updates.parquet")
    once = users.merge_users(current, batch)
    twice = users.merge_users(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_version_history_agrees_with_the_merged_users(spark, mid_dir):
    current = spark.read.parquet(f"{mid_dir}/user_profiles.parquet")
    batch = spark.read.parquet(f"{mid_dir}/user_updates.parquet")
    states = current.unionByName(batch).select("user_id", "email", "updated")
    history = users.email_versions(states)
    now = {(r.user_id, r.email) for r in history.where("is_current").collect()}
    assert now == {(r.user_id, r.email) for r in users.merge_users(current, batch).collect()}
    again = users.email_versions(states.unionByName(batch.select("user_id", "email", "updated")))
    assert sorted(map(str, again.collect())) == sorted(map(str, history.collect()))


def test_sessions_end_after_the_gap_and_cross_midnight(spark, tmp_path):
    # Made-up events: times in minutes around the midnight that ends 1970-01-01.
    minutes = [1400, 1430, 1439, 1469, 1500, 1530, 1530]
    rows = [("u", m * 60_000_000, "purchase" if m == 1439 else "home") for m in minutes] + [("v", 0, "home")]
    (spark.createDataFrame(rows, "user_id string, event_timestamp long, event_name string")
     .write.parquet(str(tmp_path / "shop_events.parquet")))
    found = sorted((r.user_id, r.session_no, r.events, r.purchases) for r in events.user_sessions(spark, str(tmp_path)).collect())
    assert found == [("u", 1, 4, 1), ("u", 2, 2, 0), ("v", 1, 1, 0)]


def test_every_state_has_its_own_folder(spark, small_dir, tmp_path):
    states = ["", "_x", "__null__", None, "CA", "Å b/c"]  # made up, to try names that no folder can have
    event = spark.read.parquet(f"{small_dir}/shop_events.parquet").where("event_name = 'purchase'").limit(1)
    rows = event.withColumn("state", F.explode(F.array(*[F.lit(x) for x in states])))
    rows.withColumn("geo", F.struct(F.lit("x").alias("city"), "state")).drop("state").write.parquet(str(tmp_path / "shop_events.parquet"))
    found = events.state_split_sink(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.state for r in found.collect()} == set(states) and found.count() == len(states)
    folders = {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()}
    assert len(folders) == len(states) and {"__null__", "state=CA", "state=_"} <= folders


def test_pages_of_a_table_in_ranges(spark, monkeypatch):
    monkeypatch.setattr("kestrel.operators.ordering.PAGE_RANGE_ROWS", 50)
    df = spark.range(5000).select((F.col("id") * 7919 % 5000 / 3).cast("int").alias("a"), "id")
    expected = sorted((r.a, r.id) for r in df.collect())
    for offset in (0, 1, 2500, 4990, 6000):
        rows = page(df, offset, 20, [F.asc("a"), F.asc("id")], "a").collect()
        assert sorted((r.position, r.a, r.id) for r in rows) == [
            (offset + i + 1, *x) for i, x in enumerate(expected[offset:offset + 20])]
