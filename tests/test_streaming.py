import os

import pytest
from pyspark.sql import functions as F

from kestrel.sources.envelopes import distinct_messages, split_envelopes
from kestrel.streaming import envelopes as env_stream
from kestrel.streaming import posts as post_stream


def land_in_chunks(df, order_col, folder, chunks):
    """Write ``df`` in ``order_col`` order as ``chunks`` numbered Parquet files; return their paths."""
    rows = df.orderBy(order_col).collect()
    size = -(-len(rows) // chunks)
    paths = []
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            path = os.path.join(folder, f"chunk-{i:03d}")
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(path)
            paths.append(path)
    return paths


def replay(spark, df, order_col, tmp_path, run, chunks=4):
    """Land the first half of the chunks, run, land the rest, run again (a restart)."""
    staged = str(tmp_path / "staged")
    source = str(tmp_path / "source")
    os.makedirs(source)
    paths = land_in_chunks(df, order_col, staged, chunks)
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{i:03d}-{f}"))
        if i == len(paths) // 2 - 1 or i == len(paths) - 1:
            run(source)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def posts_df(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/social_posts.parquet")


def test_hashtag_windows_equal_batch(spark, posts_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(spark, posts_df, "received_at", tmp_path,
           lambda src: post_stream.run_hashtag_windows(spark, src, out, ckpt))
    got = post_stream.hashtag_window_table(spark, out)
    assert as_set(got) == as_set(post_stream.hashtag_window_counts(posts_df))


def test_hashtag_top10_equal_batch(spark, posts_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(spark, posts_df, "received_at", tmp_path,
           lambda src: post_stream.run_hashtag_top10(spark, src, out, ckpt))
    want = post_stream.top_tags(post_stream.hashtag_window_counts(posts_df))
    assert as_set(post_stream.hashtag_top10_table(spark, out)) == as_set(want)


def test_word_counts_equal_batch(spark, posts_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(spark, posts_df, "received_at", tmp_path,
           lambda src: post_stream.run_word_counts(spark, src, out, ckpt))
    assert as_set(post_stream.word_count_table(spark, out)) == as_set(post_stream.word_window_counts(posts_df))


def test_keyword_filter_equal_batch(spark, posts_df, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(spark, posts_df, "received_at", tmp_path,
           lambda src: post_stream.run_keyword_filter(spark, src, out, ckpt))
    got = post_stream.keyword_table(spark, out)
    assert got.count() == got.select("post_id").distinct().count()
    assert as_set(got) == as_set(post_stream.keyword_posts(posts_df))


def test_envelope_ingest_and_counts_equal_batch(spark, mid_dir, tmp_path):
    env = spark.read.parquet(f"{mid_dir}/event_envelopes.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    counts, ckpt2 = str(tmp_path / "counts"), str(tmp_path / "ckpt2")

    def run(src):
        env_stream.run_envelope_ingest(spark, src, out, ckpt)
        env_stream.run_event_counts(spark, out, counts, ckpt2)

    replay(spark, env, "timestamp", tmp_path, run)
    decoded, quarantined = split_envelopes(distinct_messages(env))
    got = env_stream.decoded_table(spark, out)
    assert as_set(got) == as_set(decoded.select(*got.columns))
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantined.count()
    want = env_stream.hourly_event_counts(env_stream.hourly_user_counts(decoded))
    assert as_set(env_stream.event_count_table(spark, counts)) == as_set(want)


def test_keyed_log_snapshot_bounds_reads(spark, tmp_path):
    from kestrel.streaming.sinks import KeyedLogSink
    sink = KeyedLogSink(str(tmp_path / "log"), ["k"])
    schema = "k string, v bigint"
    sink.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    sink.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert sink.snapshot(spark, schema) == 1
    sink.write(spark.createDataFrame([("b", 3)], schema), 2)
    assert sorted(tuple(r) for r in sink.current(spark, schema).collect()) == [("a", 2), ("b", 3)]
    sink.write(spark.createDataFrame([("b", 4)], schema), 2)
    assert sorted(tuple(r) for r in sink.current(spark, schema).collect()) == [("a", 2), ("b", 4)]


def test_append_new_is_idempotent(spark, tmp_path):
    from kestrel.streaming.sinks import append_new
    target = str(tmp_path / "t")
    schema = "topic string, partition int, offset bigint, v string"
    keys = ["topic", "partition", "offset"]
    append_new(spark, spark.createDataFrame([], schema), target, keys, partition_by=["topic", "partition"])
    batch = spark.createDataFrame([("a", 0, 1, "x"), ("a", 1, 1, "y"), ("b", 0, 5, "z")], schema)
    append_new(spark, batch, target, keys, partition_by=["topic", "partition"])
    append_new(spark, batch, target, keys, partition_by=["topic", "partition"])
    later = spark.createDataFrame([("a", 0, 1, "x"), ("a", 0, 2, "w")], schema)
    append_new(spark, later, target, keys, partition_by=["topic", "partition"])
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(target).select(*keys, "v").collect())
    assert got == [("a", 0, 1, "x"), ("a", 0, 2, "w"), ("a", 1, 1, "y"), ("b", 0, 5, "z")]


def test_appended_files_follow_from_positions_not_tasks(spark, tmp_path):
    from kestrel.streaming.sinks import append_new
    n = F.col("id")
    rows = spark.range(4000).repartition(16).select(
        F.when(n % 2 == 0, "a").otherwise("b").alias("topic"), (n % 4 > 1).cast("int").alias("partition"),
        n.alias("offset"), F.lit("x").alias("v"))
    target = str(tmp_path / "t")
    append_new(spark, rows, target, ["topic", "partition", "offset"], partition_by=["topic", "partition"])
    found = spark.read.parquet(target)
    assert found.count() == 4000 and len(found.inputFiles()) == 4


def test_ingest_parses_each_message_once(spark, tmp_path, monkeypatch):
    # Made-up messages; every tenth is broken.
    text = F.when(F.col("id") % 10 == 0, "{broken").otherwise('{"user_id":"u","event_name":"view","event_timestamp":5}')
    source = str(tmp_path / "source")
    spark.range(500).select(
        F.lit("k").cast("binary").alias("key"), F.col("id").alias("offset"), F.lit(0).alias("partition"),
        F.lit(5).cast("bigint").alias("timestamp"), F.lit("t").alias("topic"), text.cast("binary").alias("value"),
    ).coalesce(1).write.parquet(source)
    parsed, parse = spark.sparkContext.accumulator(0), env_stream.parse_envelopes

    def counted(envelopes):
        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch
        out = parse(envelopes)
        return out.mapInArrow(count, out.schema)

    monkeypatch.setattr(env_stream, "parse_envelopes", counted)
    out = str(tmp_path / "out")
    env_stream.run_envelope_ingest(spark, source, out, str(tmp_path / "ckpt"))
    assert env_stream.decoded_table(spark, out).count() == 450
    assert spark.read.parquet(f"{out}/quarantine").count() == 50
    assert parsed.value == 500
