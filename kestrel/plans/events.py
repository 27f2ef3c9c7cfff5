"""Clickstream event jobs: history loads, compaction, deletes, splits and activity reports.

Landed event files repeat some rows exactly and arrive late; reports count each distinct
row once. One bot user makes a large share of all rows, so per-user work is written as
map-side-combining aggregates rather than per-user windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import dates
from kestrel.operators.dedupe import repeat_groups
from kestrel.operators.frames import pivot_table
from kestrel.operators.ordering import page
from kestrel.session import new_output_dir
from kestrel.sources.files import input_bytes
from kestrel.sources.tables import SHOP_EVENTS_DDL, read_table, table_path

TARGET_FILE_BYTES = 128 * 1024 * 1024


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events").distinct()


def event_history_rows(events: DataFrame) -> DataFrame:
    """The typed event history layout of landed clickstream rows."""
    qty = F.aggregate("items", F.lit(0).cast("bigint"),
                      lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))
    return events.select(
        "user_id", "event_name", "device", "traffic_source",
        F.col("geo.city").alias("city"), F.col("geo.state").alias("state"),
        dates.micros_to_ts("event_timestamp").alias("event_ts"),
        dates.micros_to_ts("event_previous_timestamp").alias("previous_ts"),
        dates.micros_to_ts("user_first_touch_timestamp").alias("first_touch_ts"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.size("items").cast("int").alias("item_count"),
        qty.alias("quantity"),
    )


def load_event_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Read landed event files with the declared layout, drop exact repeats, write the history."""
    landed = spark.read.schema(SHOP_EVENTS_DDL).parquet(table_path(data_dir, "shop_events"))
    out = table_dir or new_output_dir(spark, "event_history")
    event_history_rows(landed.distinct()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def compact_files(spark: SparkSession, source: str, target: str,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet table at ``source`` into ``target`` as few large files.

    Rows are unchanged (repeats kept, nothing sorted away). The file count is
    ``max(1, ceil(input bytes / target_file_bytes))``. ``target`` must be a new folder;
    readers should switch to it only once this returns.
    """
    files = max(1, math.ceil(input_bytes(spark, source) / target_file_bytes))
    df = spark.read.parquet(source)
    # coalesce merges the scan's input splits (already packed to similar sizes) into
    # ``files`` tasks without a shuffle; each task writes one file.
    df.coalesce(files).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def compact_event_files(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The event table rewritten into files of about 128 MiB, in a new folder."""
    out = table_dir or new_output_dir(spark, "events_compacted")
    return compact_files(spark, table_path(data_dir, "shop_events"), out)


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and purchase share by UTC weekday and hour."""
    ev = distinct_events(spark, data_dir).select(
        dates.micros_to_utc_date("event_timestamp").alias("_d"),
        dates.micros_to_utc_hour("event_timestamp").alias("hour"), "event_name")
    out = ev.groupBy(F.dayofweek("_d").alias("day_of_week"), "hour").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchase_events"))
    # The name follows from the weekday number; 1970-01-04 was a Sunday.
    name = dates.day_name(F.date_add(F.lit("1970-01-03").cast("date"), F.col("day_of_week")))
    return out.select("day_of_week", "hour", name.alias("day_name"), "events", "purchase_events",
                      (F.col("purchase_events") / F.col("events")).alias("share"))


def event_name_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and ordinal of each event name, most frequent first."""
    ev = distinct_events(spark, data_dir).select("event_name")
    counts = ev.groupBy("event_name").agg(F.count("*").alias("events"))
    # The aggregate holds one row per event name, a small closed vocabulary, so the
    # total and the ordinal are taken over it in one task.
    whole = Window.partitionBy()
    ordered = Window.orderBy(F.col("events").desc(), F.col("event_name").asc())
    return counts.select(
        "event_name", "events", (F.col("events") / F.sum("events").over(whole)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("ordinal"))


def user_first_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last non-null device and traffic source per user, by event time."""
    ev = distinct_events(spark, data_dir).select("user_id", "event_timestamp", "device", "traffic_source")
    ts = F.col("event_timestamp")

    def first(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(ts, F.col(c))))[c]

    def last(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct(ts, F.col(c))))[c]

    return ev.groupBy("user_id").agg(
        first("device").alias("first_device"), last("device").alias("last_device"),
        first("traffic_source").alias("first_source"), last("traffic_source").alias("last_source"),
        F.count("*").alias("events"))


def top_items_per_state(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased items per state, from purchase events."""
    ev = distinct_events(spark, data_dir).filter(F.col("event_name") == "purchase")
    lines = ev.select(F.col("geo.state").alias("state"), F.explode("items").alias("it")).filter(
        F.col("state").isNotNull())
    qty = lines.groupBy("state", F.col("it.item_id").alias("item_id")).agg(
        F.sum("it.quantity").alias("quantity"))
    # After aggregation a state holds one row per catalogue item, so ranking per state is cheap.
    w = Window.partitionBy("state").orderBy(F.col("quantity").desc(), F.col("item_id").asc())
    return qty.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def event_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys (user, time, name) occurring more than once: copies and distinct versions."""
    ev = read_table(spark, data_dir, "shop_events")
    return repeat_groups(ev, ["user_id", "event_timestamp", "event_name"])


def daily_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: views, cart adds, checkouts and purchases, with the view-to-purchase rate."""
    ev = distinct_events(spark, data_dir).select(
        dates.micros_to_utc_date("event_timestamp").alias("day"), "event_name")
    name = F.col("event_name")
    out = ev.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_if(name == "product_view").alias("views"),
        F.count_if(name == "add_to_cart").alias("carts"),
        F.count_if(name == "checkout").alias("checkouts"),
        F.count_if(name == "purchase").alias("purchases"))
    return out.withColumn("rate", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))


def event_page(spark: SparkSession, data_dir: str, offset: int = 1000, size: int = 500) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the event history in a fixed total order."""
    ev = read_table(spark, data_dir, "shop_events").select(
        "user_id", "event_name", "event_timestamp", "device", "traffic_source", "event_previous_timestamp")
    order = [F.col("event_timestamp").asc(), F.col("user_id").asc(), F.col("event_name").asc(),
             F.col("device").asc_nulls_last(), F.col("traffic_source").asc_nulls_last(),
             F.col("event_previous_timestamp").asc_nulls_last()]
    return page(ev, offset, size, order, "event_timestamp").select(
        "position", "user_id", "event_name", "event_timestamp", "device", "traffic_source")


def delete_events(events: DataFrame, condition) -> tuple[DataFrame, DataFrame]:
    """Split into (kept, deleted); a row whose condition is null is kept."""
    hit = F.coalesce(condition, F.lit(False))
    return events.filter(~hit), events.filter(hit)


def delete_bot_events(spark: SparkSession, data_dir: str, user: str = "u00000000000007",
                      table_dir: str | None = None) -> DataFrame:
    """Delete one user's events: write the table without them and return the deleted rows."""
    events = read_table(spark, data_dir, "shop_events")
    kept, deleted = delete_events(events, F.col("user_id") == F.lit(user))
    out = table_dir or new_output_dir(spark, "events_without_user")
    kept.write.mode("errorifexists").parquet(out)
    return deleted.select("user_id", "event_name", "event_timestamp", "device")


NULL_STATE_DIR = "__null__"


def state_split_sink(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Purchase events written to one folder per state, and to ``__null__`` for no state.

    A folder is named ``state=<state>``; an empty state, which cannot name a folder, and one that
    begins with an underscore get one underscore in front. Returns the union of all outputs with
    the state column.
    """
    out = table_dir or new_output_dir(spark, "purchase_events_by_state")
    rows = (distinct_events(spark, data_dir).filter(F.col("event_name") == "purchase").select(
        F.col("geo.state").alias("state"), "user_id", dates.micros_to_ts("event_timestamp").alias("event_ts"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"))).persist()
    marked = (F.col("state") == "") | F.col("state").startswith("_")
    # Rebalancing brings each state together in few files and splits a state with very many rows.
    (rows.where("state is not null").withColumn("state", F.when(marked, F.concat(F.lit("_"), "state")).otherwise(F.col("state")))
     .hint("rebalance", "state").write.partitionBy("state").parquet(out))
    rows.where("state is null").drop("state").write.parquet(f"{out}/{NULL_STATE_DIR}")
    rows.unpersist()
    columns = "user_id string, event_ts timestamp, revenue double"
    named = spark.read.schema(f"{columns}, state string").parquet(out)
    unnamed = spark.read.schema(columns).parquet(f"{out}/{NULL_STATE_DIR}").withColumn("state", F.lit(None).cast("string"))
    state = F.when(F.col("state").startswith("_"), F.expr("substring(state, 2)")).otherwise(F.col("state"))
    return named.withColumn("state", state).unionByName(unnamed).select("state", "user_id", "event_ts", "revenue")


def spend_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers spend per item line: state and item down, half-year and coupon use across."""
    bought = (read_table(spark, data_dir, "shop_events").where(F.col("event_name") == "purchase").distinct()
              .select(F.col("geo.state").alias("state"), (F.month(dates.micros_to_utc_date("event_timestamp")) <= 6).alias("h1"),
                      F.explode("items").alias("item"))
              .select("state", "item.item_id", "h1", F.col("item.coupon").isNotNull().alias("coupon"),
                      F.col("item.item_revenue_in_usd").alias("spent"))
              .where(F.col("spent").isNotNull()))
    columns = {f"{half}_{price}": (F.col("h1") == (half == "h1")) & (F.col("coupon") == (price == "coupon"))
               for half in ("h1", "h2") for price in ("coupon", "full")}
    return pivot_table(bought, ["state", "item_id"], columns, "spent")


DAY_MICROS = 86_400_000_000


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: events that follow each other within the gap.

    Sessions are first built within each day and then joined across midnight. So a user with a
    large share of all events is spread over as many tasks as there are days.
    """
    gap = gap_minutes * 60_000_000
    events = distinct_events(spark, data_dir).select(
        "user_id", F.floor(F.col("event_timestamp") / DAY_MICROS).alias("day"), F.col("event_timestamp").alias("started"),
        F.col("event_timestamp").alias("ended"), F.lit(1).alias("events"),
        (F.col("event_name") == "purchase").cast("int").alias("purchases"))

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        """Parts of sessions, in order of time, put together where they are close enough."""
        order = Window.partitionBy(*keys).orderBy("started", "ended")
        begins = F.coalesce(F.col("started") - F.lag("ended").over(order) > gap, F.lit(True)).cast("int")
        return (parts.withColumn("begins", begins).withColumn("session_no", F.sum("begins").over(order))
                .groupBy(*keys, "session_no").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                                  F.sum("events").alias("events"), F.sum("purchases").alias("purchases")))

    return joined(joined(events, "user_id", "day").drop("session_no"), "user_id").select(
        "user_id", "session_no", dates.micros_to_ts("started").alias("started_at"),
        dates.micros_to_ts("ended").alias("ended_at"), "events", "purchases")


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue credited to the first and to the last traffic source before each.

    A purchase looks back within its own day and, for earlier days, at one summary row per user
    and day, so a user with very many events is spread over tasks by day.
    """
    moments = (distinct_events(spark, data_dir)
               .withColumns({"time": F.col("event_timestamp"), "day": F.floor(F.col("event_timestamp") / DAY_MICROS),
                             "bought": F.col("event_name") == "purchase"})
               .groupBy("user_id", "day", "time")
               .agg(F.min("traffic_source").alias("source"), F.count_if("bought").alias("purchases"),
                    F.sum(F.when(F.col("bought"), F.col("ecommerce.purchase_revenue_in_usd"))).alias("revenue")))
    touch = F.when(F.col("source").isNotNull(), F.col("time"))
    per_day = moments.groupBy("user_id", "day").agg(F.min_by("source", touch).alias("first"), F.max_by("source", touch).alias("last"))

    def before(column: str, end, *keys: str, order: str):
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return end(column, ignorenulls=True).over(earlier)

    earlier_days = per_day.select("user_id", "day", before("first", F.first, "user_id", order="day").alias("first"),
                                  before("last", F.last, "user_id", order="day").alias("last"))
    same_day = moments.withColumns({"first_today": before("source", F.first, "user_id", "day", order="time"),
                                    "last_today": before("source", F.last, "user_id", "day", order="time")})
    credited = F.array(F.struct(F.lit("first").alias("model"), F.coalesce("first", "first_today").alias("traffic_source")),
                       F.struct(F.lit("last").alias("model"), F.coalesce("last_today", "last").alias("traffic_source")))
    return (same_day.where("purchases > 0").join(earlier_days, ["user_id", "day"])
            .select("purchases", "revenue", F.inline(credited)).groupBy("model", "traffic_source")
            .agg(F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
