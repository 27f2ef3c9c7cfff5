import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.functions import dates, text
from kestrel.operators import frames
from kestrel.operators.ordering import average_rank, global_ordinal
from kestrel.operators.stats import all_modes, exact_percentiles

ROWS = [
    ("a", 1, 5.0, "x"), ("b", 2, None, "y"), ("a", 3, 5.0, None), ("c", None, 3.0, "x"),
    ("b", 5, 1.0, "z"), ("d", 6, None, None), ("a", 7, 5.0, "x"), (None, 8, 2.0, "y"),
]
SCHEMA = "k string, n int, v double, s string"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def pdf():
    return pd.DataFrame(ROWS, columns=["k", "n", "v", "s"])


def _vals(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_mask_not_counts_missing_as_false(df, pdf):
    got = sorted(r.n for r in df.filter(frames.mask_not(F.col("v") > 2)).collect() if r.n is not None)
    want = sorted(int(n) for n in pdf[~(pdf.v > 2)].n.dropna())
    assert got == want


def test_drop_duplicates_keep_modes(df, pdf):
    order = ["n"]
    sorted_pdf = pdf.sort_values("n", na_position="last")
    for keep in ("first", "last", False):
        got = sorted(((r.k, r.n) for r in frames.drop_duplicates(df, ["k"], order, keep).collect()), key=str)
        want = sorted(((_vals(k), None if pd.isna(n) else int(n))
                       for k, n in sorted_pdf.drop_duplicates("k", keep=keep)[["k", "n"]].itertuples(index=False)),
                      key=str)
        assert got == want, keep


def test_average_rank_matches_pandas(df, pdf):
    got = {r.n: r.rank for r in average_rank(df, "v", "rank", descending=True).collect()}
    want = pdf.assign(rank=pdf.v.rank(ascending=False, method="average"))
    for n, r in zip(want.n, want["rank"]):
        if not pd.isna(n):
            assert _vals(got[int(n)]) == _vals(r)


def test_exact_percentiles_match_pandas(df, pdf):
    got = exact_percentiles(df, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).first()
    q = pdf.v.quantile([0.25, 0.5, 0.75])
    assert [got.p25, got.p50, got.p75] == pytest.approx(list(q))
    per_key = {r.k: r.p50 for r in exact_percentiles(df, "v", [0.5], ["p50"], keys=["k"]).collect()}
    want = pdf.dropna(subset=["v"]).groupby("k", dropna=False).v.median()
    for k, m in want.items():
        assert per_key[_vals(k)] == pytest.approx(m)


def test_all_modes(spark):
    df = spark.createDataFrame([(x,) for x in [3, 1, 3, 1, 2, None, None, None]], "x int")
    row = all_modes(df, "x").first()
    assert row.modes == [1, 3] and row.mode_count == 2


def test_global_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("g", F.col("id") % 13)
    got = global_ordinal(df, [F.col("g").asc(), F.col("id").desc()], "pos").collect()
    want = sorted(((r.g, -r.id) for r in got))
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 1001))
    assert [(r.g, -r.id) for r in by_pos] == want


def test_position_slice_negative(df):
    got = [r.n for r in frames.position_slice(df, [F.col("n").asc_nulls_first()], -3, -1).collect()]
    assert sorted(got) == [6, 7]


def test_pivot_unique_and_guard(spark):
    long = spark.createDataFrame([("r1", "a", 1), ("r1", "b", 2), ("r2", "a", 3)], "i string, c string, v int")
    wide = {r.i: (r.a, r.b) for r in frames.pivot_unique(long, ["i"], "c", "v").collect()}
    assert wide == {"r1": (1, 2), "r2": (3, None)}
    with pytest.raises(ValueError):
        frames.pivot_unique(long.unionByName(long), ["i"], "c", "v")


def test_stack_drops_nulls(df, pdf):
    got = frames.stack(df.select("n", "v", F.col("n").cast("double").alias("w")), ["n"], ["v", "w"]).count()
    want = pdf.assign(w=pdf.n.astype(float)).set_index("n")[["v", "w"]].stack().shape[0]
    assert got == want


def test_join_with_suffixes_and_map_lookup(spark):
    a = spark.createDataFrame([(1, "p"), (2, "q")], "id int, name string")
    b = spark.createDataFrame([(1, "r"), (1, "s")], "id int, name string")
    out = frames.join_with_suffixes(a, b, ["id"])
    assert sorted(out.columns) == ["id", "name_x", "name_y"] and out.count() == 2
    m = a.select(frames.map_lookup("name", {"p": "P"}, null_value="none").alias("m"))
    assert sorted(r.m or "" for r in m.collect()) == ["", "P"]


def test_row_totals_skip_nulls(df, pdf):
    got = sorted(r.total for r in frames.row_totals(df, ["n", "v"]).collect())
    want = sorted(pdf[["n", "v"]].sum(axis=1))
    assert got == pytest.approx(want)


def test_update_from_keeps_unmatched(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    s = spark.createDataFrame([(2, None)], "id int, nv string")
    got = sorted(frames.update_from(t, s, ["id"], {"v": "nv"}).collect())
    assert [tuple(r) for r in got] == [(1, "a"), (2, None)]


# Made-up names and strings for the text helpers, with odd punctuation and white space.
NAMES = ["o'neil a-b", "hello WORLD", "x", "", None, "3rd place-ok", "émile zola"]


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in NAMES], "s string")
    got = [r.t for r in df.select(text.title_case("s").alias("t")).collect()]
    assert got == [None if s is None else s.title() for s in NAMES]


def test_split_helpers_match_pandas(spark):
    vals = ["a.b.c", "a", None, "a..b"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.p for r in df.select(text.split_part("s", ".", 1).alias("p")).collect()]
    want = pd.Series(vals).str.split(".").str.get(1)
    assert got == [_vals(x) for x in want]
    cols = df.select(*[c.alias(f"c{i}") for i, c in enumerate(text.split_expand("s", ".", 1))]).collect()
    want2 = pd.Series(vals).str.split(".", n=1, expand=True)
    for r, (_, w) in zip(cols, want2.iterrows()):
        assert (r.c0, r.c1) == (_vals(w[0]), _vals(w[1]))


def test_word_and_substring_counts(spark):
    df = spark.createDataFrame([("The cat and the hat",), ("x",)], "s string")
    got = df.select(text.word_count("s", "the").alias("w"), text.substring_count("s", "at").alias("c")).collect()
    assert [(r.w, r.c) for r in got] == [(2, 2), (0, 0)]


def test_short_year_and_clock_parsing(spark):
    df = spark.createDataFrame([("5/24/98", "1:30 PM"), ("1/2/05", "12:05 AM"), ("bad", None)], "d string, t string")
    got = df.select(dates.parse_short_year_date("d").alias("d"), dates.clock_seconds("t").alias("t")).collect()
    assert [(r.d, r.t) for r in got] == [(dt.date(1998, 5, 24), 13 * 3600 + 1800), (dt.date(2005, 1, 2), 300),
                                         (None, None)]


def test_date_range_matches_pandas(spark):
    for freq in ("D", "3D", "W", "W-FRI", "M", "MS", "B"):
        got = [r.d for r in dates.date_range(spark, "2024-01-01", "2024-03-31", freq=freq).orderBy("d").collect()]
        pfreq = {"M": "ME", "A": "YE"}.get(freq, freq)
        want = [t.date() for t in pd.date_range("2024-01-01", "2024-03-31", freq=pfreq)]
        assert got == want, freq


def test_date_flags_and_anchors_match_pandas(spark):
    days = pd.date_range("2023-01-01", "2025-12-31", freq="D")
    df = spark.createDataFrame([(d.date(),) for d in days], "d date")
    got = df.select(
        "d", dates.is_month_start("d").alias("ms"), dates.is_month_end("d").alias("me"),
        dates.is_quarter_start("d").alias("qs"), dates.next_month_end("d").alias("nme"),
        dates.prev_quarter_begin("d").alias("pqb"), dates.next_year_end("d").alias("nye")).collect()
    got = {r.d: r for r in got}
    for d in days:
        r = got[d.date()]
        assert (r.ms, r.me, r.qs) == (d.is_month_start, d.is_month_end, d.is_quarter_start)
        assert r.nme == (d + pd.offsets.MonthEnd()).date()
        assert r.pqb == (d - pd.offsets.QuarterBegin(startingMonth=1)).date()
        assert r.nye == (d + pd.offsets.YearEnd()).date()


def test_sql_over_views_with_parameters(spark, df):
    from kestrel.sources.tables import sql_over
    out = sql_over(spark, {"t": df}, "SELECT k, count(*) AS n FROM t WHERE n > :lo GROUP BY k", {"lo": 2})
    assert sorted((r.k, r.n) for r in out.collect() if r.k) == [("a", 2), ("b", 1), ("d", 1)]


def test_rescalers(spark):
    from kestrel.operators.ml import minmax_rescale, moment_rescale
    d = spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "x double")
    got = [r.s for r in d.select(minmax_rescale(d, "x", 0, 10, 2).alias("s")).orderBy("s").collect()]
    assert got == [0.0, 5.0, 10.0]
    m = d.select(moment_rescale("x", 3.0, 2.0, 10.0).alias("m")).orderBy("m").collect()
    assert [round(r.m, 6) for r in m] == [round((x - 3.0) / 2.0 * (3.0 / 4.1) + 10.0, 6) for x in (1.0, 3.0, 5.0)]


def test_mask_where_matches_pandas(df, pdf):
    got = sorted((r.k, r.n, r.v) for r in frames.mask_where(df, F.col("v") > 2, keep=["k"]).collect() if r.k)
    masked = pdf.drop(columns="s").set_index("k").where(pdf.set_index("k").v > 2).reset_index()
    want = sorted((k, None if pd.isna(n) else int(n), _vals(v)) for k, n, v in masked.itertuples(index=False) if k)
    assert got == want


def test_key_range_slice_is_inclusive(spark):
    t = spark.createDataFrame([(a, b) for a in range(3) for b in range(3)], "a int, b int")
    got = sorted(tuple(r) for r in frames.key_range_slice(t, ["a", "b"], (0, 2), (2, 0)).collect())
    assert got == [(0, 2), (1, 0), (1, 1), (1, 2), (2, 0)]


def test_positional_join_aligns_rows(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "i int, x string")
    b = spark.createDataFrame([(20, "B"), (10, "A")], "j int, y string")
    got = sorted((r.row, r.x, r.y) for r in frames.positional_join(a, b, [F.col("i")], [F.col("j")]).collect())
    assert got == [(1, "a", "A"), (2, "b", "B"), (3, "c", None)]


def test_insert_rows_pads_missing_columns(spark):
    t = spark.createDataFrame([(1, "a", 2.0)], "id int, name string, score double")
    r = spark.createDataFrame([(2, "b")], "id int, name string")
    got = sorted(tuple(x) for x in frames.insert_rows(t, r).collect())
    assert got == [(1, "a", 2.0), (2, "b", None)]


def test_sanitize_utf8_drops_bad_bytes(spark):
    # Made-up byte strings for the test, one with an invalid UTF-8 sequence.
    b = spark.createDataFrame([(bytearray(b"ok \xff done"),), (bytearray("café".encode()),)], "b binary")
    got = [r.t for r in b.select(text.sanitize_utf8(F.col("b").cast("string")).alias("t")).collect()]
    assert got == ["ok  done", "café"]


def test_time_and_epoch_helpers(spark):
    t = spark.createDataFrame([(dt.datetime(2025, 1, 2, 13, 4, 5), 1_700_000_000_123)], "ts timestamp, ms bigint")
    r = t.select(dates.time_of_day_seconds("ts").alias("s"), dates.millis_to_ts("ms").alias("m")).first()
    assert r.s == 13 * 3600 + 4 * 60 + 5
    assert r.m == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


def test_hash_split_is_disjoint_and_complete(spark):
    from kestrel.operators.ml import hash_split
    d = spark.range(2000)
    a, b, c = hash_split(d, 3, [0.5, 0.3, 0.2], "id")
    ids = [set(r.id for r in x.collect()) for x in (a, b, c)]
    assert sum(len(s) for s in ids) == 2000 and len(set().union(*ids)) == 2000
    assert abs(len(ids[0]) / 2000 - 0.5) < 0.05


def test_value_shares(spark, df, pdf):
    from kestrel.operators.stats import value_shares
    got = {r.k: (r["count"], r.share) for r in value_shares(df, "k").collect()}
    want = pdf.k.value_counts(dropna=False)
    for k, n in want.items():
        assert got[_vals(k)] == (n, pytest.approx(n / len(pdf)))
