"""Retail 4-5-4 trading calendar and the reports keyed on it.

A trading year runs Sunday to Saturday in whole weeks, from February to January.
Months are runs of 4, 5 and 4 weeks; which weeks form a month comes from a rule table
(``trading_months``: one row per year and month with its first and last week number).

The calendar is one row per date: at most a few hundred rows per trading year, so it is
built as a single lazy plan (year table, date explode, projection, range join to the
rules) and broadcast to fact tables, which are pre-aggregated by date before the join
so that the join never touches fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import day_name, micros_to_utc_date
from kestrel.operators.dedupe import distinct_by_key
from kestrel.operators.frames import row_totals, unstack
from kestrel.operators.joins import broadcast_if_small
from kestrel.sources.tables import read_table

# Labels used in year_and_month for trading months 1-12 (February to January);
# June and July are written in full.
MONTH_LABELS = ["Feb", "Mar", "Apr", "May", "June", "July", "Aug", "Sep", "Oct", "Nov", "Dec", "Jan"]

# Trading years of the shop data: (label, first Sunday, last Saturday).
SHOP_TRADING_YEARS = [
    ("2024 - 25", dt.date(2024, 1, 28), dt.date(2025, 1, 25)),
    ("2025 - 26", dt.date(2025, 1, 26), dt.date(2026, 1, 31)),
    ("2026 - 27", dt.date(2026, 2, 1), dt.date(2027, 2, 6)),
]

CALENDAR_COLUMNS = [
    "date", "year_start", "year_end", "year_label", "day_name", "day_of_week", "week_start",
    "week_end", "week_number", "year_and_week", "year_and_week_sort", "trading_month_number",
    "month_name", "month_start", "month_end", "year_and_month", "year_and_month_sort",
    "day_of_trading_month", "year_and_season", "year_and_half", "year_and_quarter",
]


def trading_years(spark: SparkSession, years) -> DataFrame:
    """A year table from ``(year_label, year_start, year_end)`` tuples."""
    return spark.createDataFrame(years, "year_label string, year_start date, year_end date")


def calendar_days(years: DataFrame) -> DataFrame:
    """One row per date of each trading year, with its week fields."""
    days = years.select(
        "year_label", "year_start", "year_end",
        F.explode(F.sequence("year_start", "year_end")).alias("date"),
    )
    dow = F.dayofweek("date")
    week_start = F.date_sub("date", dow - 1)
    week_number = (F.lit(1) + F.floor(F.datediff(week_start, F.col("year_start")) / 7)).cast("int")
    first_year = F.substring("year_label", 1, 4).cast("int")
    return days.select(
        "date", "year_start", "year_end", "year_label",
        day_name("date").alias("day_name"),
        dow.alias("day_of_week"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        week_number.alias("week_number"),
        F.concat(F.col("year_label"), F.lit(" - W"), week_number.cast("string")).alias("year_and_week"),
        (first_year * 100 + week_number).cast("int").alias("year_and_week_sort"),
        first_year.alias("_first_year"),
    )


def build_calendar(years: DataFrame, rules: DataFrame, periods_from_rules: bool) -> DataFrame:
    """The 21-column daily calendar.

    ``rules`` maps each year's week ranges to trading months. With ``periods_from_rules``
    season, half and quarter come from the rule row; otherwise they are derived from the
    month number (months 1-6 are SS and H1, quarters are three months).
    """
    days = calendar_days(years)
    rule_cols = rules.select(
        F.col("year_label").alias("_rule_year"), "trading_month_number", "month_name",
        "week_start_number", "week_end_number", "season_code", "half_code", "quarter_num",
    )
    joined = days.join(
        F.broadcast(rule_cols),
        (days.year_label == rule_cols._rule_year)
        & days.week_number.between(rule_cols.week_start_number, rule_cols.week_end_number),
        "left",
    )
    month = F.col("trading_month_number")
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    if periods_from_rules:
        season, half, quarter = F.col("season_code"), F.col("half_code"), F.col("quarter_num")
    else:
        season = F.when(month <= 6, "SS").when(month.isNotNull(), "AW")
        half = F.when(month <= 6, "H1").when(month.isNotNull(), "H2")
        quarter = F.floor((month + 2) / 3).cast("int")
    in_month = Window.partitionBy("year_label", "trading_month_number")
    ordered = in_month.orderBy("date")
    dash = F.lit(" - ")
    return joined.select(
        "date", "year_start", "year_end", "year_label", "day_name", "day_of_week", "week_start",
        "week_end", "week_number", "year_and_week", "year_and_week_sort",
        month.cast("int").alias("trading_month_number"), "month_name",
        F.min("date").over(in_month).alias("month_start"),
        F.max("date").over(in_month).alias("month_end"),
        F.concat(F.col("year_label"), dash, F.get(labels, month - 1)).alias("year_and_month"),
        (F.col("_first_year") * 100 + month).cast("int").alias("year_and_month_sort"),
        F.row_number().over(ordered).cast("int").alias("day_of_trading_month"),
        F.concat(F.col("year_label"), dash, season).alias("year_and_season"),
        F.concat(F.col("year_label"), dash, half).alias("year_and_half"),
        F.concat(F.col("year_label"), F.lit(" - Q"), quarter.cast("string")).alias("year_and_quarter"),
    )


def trading_calendar(spark: SparkSession, data_dir: str, year_label: str = "2025 - 26",
                     year_start: dt.date = dt.date(2025, 1, 26),
                     year_end: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """Daily calendar of one trading year; month names from the year's rule rows."""
    rules = read_table(spark, data_dir, "trading_months").filter(F.col("year_label") == year_label)
    years = trading_years(spark, [(year_label, year_start, year_end)])
    return build_calendar(years, rules, periods_from_rules=False)


def shop_calendar(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    """Daily calendar of several trading years with every period from the rule table."""
    rules = read_table(spark, data_dir, "trading_months")
    return build_calendar(trading_years(spark, years or SHOP_TRADING_YEARS), rules,
                          periods_from_rules=True)


def trading_calendar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar of the shop's three trading years, periods from the rule table."""
    return shop_calendar(spark, data_dir)


def calendar_for_join(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    # One row per date of the listed trading years: the bound comes from the year list,
    # not from the facts, so the broadcast size is known before any job runs.
    bound = sum((end - start).days + 1 for _, start, end in SHOP_TRADING_YEARS)
    return broadcast_if_small(shop_calendar(spark, data_dir).select("date", *cols),
                              max_rows=100_000, known_rows=bound)


def revenue_by_trading_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and items per trading month of the shop calendar."""
    orders = distinct_by_key(
        read_table(spark, data_dir, "purchases").select(
            "order_id", "transaction_timestamp", "purchase_revenue_in_usd", "total_item_quantity"),
        ["order_id"])
    daily = orders.groupBy(micros_to_utc_date("transaction_timestamp").alias("date")).agg(
        F.count("*").alias("orders"),
        F.sum("purchase_revenue_in_usd").alias("revenue"),
        F.count("purchase_revenue_in_usd").alias("_known"),
        F.sum("total_item_quantity").alias("items"),
    )
    cal = calendar_for_join(spark, data_dir, "year_and_month", "year_and_month_sort")
    return (
        daily.join(cal, "date")
        .groupBy("year_and_month", "year_and_month_sort")
        .agg(F.sum("orders").alias("orders"),
             F.when(F.sum("_known") > 0, F.sum("revenue")).alias("revenue"),
             F.sum("items").alias("items"))
    )


def _distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events").distinct()


def events_by_trading_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and users per trading week and event name."""
    events = _distinct_events(spark, data_dir).select(
        micros_to_utc_date("event_timestamp").alias("date"), "event_name", "user_id")
    # Dates map to an integer week key through the broadcast calendar, map-side; the
    # week label (one per key) is attached after the counts.
    weeks = calendar_for_join(spark, data_dir, "year_and_week_sort")
    per_user = (events.join(weeks, "date")
                .groupBy("year_and_week_sort", "event_name", "user_id").agg(F.count("*").alias("n")))
    counts = per_user.groupBy("year_and_week_sort", "event_name").agg(
        F.sum("n").alias("events"), F.count("*").alias("users"))
    labels = calendar_for_join(spark, data_dir, "year_and_week", "year_and_week_sort").drop("date").distinct()
    return counts.join(F.broadcast(labels), "year_and_week_sort").select(
        "year_and_week", "event_name", "year_and_week_sort", "events", "users")


# Event names that get their own column in the weekly pivot, in column order.
PIVOT_EVENT_NAMES = ["home", "browse", "product_view", "add_to_cart", "cart", "checkout", "purchase"]


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per trading week with one column per known event name."""
    events = _distinct_events(spark, data_dir).select(
        micros_to_utc_date("event_timestamp").alias("date"), "event_name")
    daily = events.groupBy("date", "event_name").agg(F.count("*").alias("n"))
    cal = calendar_for_join(spark, data_dir, "year_and_week")
    bucket = F.when(F.col("event_name").isin(PIVOT_EVENT_NAMES), F.col("event_name")).otherwise(
        F.lit("other_events"))
    names = PIVOT_EVENT_NAMES + ["other_events"]
    wide = (daily.join(cal, "date").withColumn("bucket", bucket)
            .groupBy("year_and_week").pivot("bucket", names).agg(F.sum("n")))
    return wide.select("year_and_week", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                          for n in names])


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, Sunday, month-start, month-end, business-day and year-end dates over the event span."""
    span = read_table(spark, data_dir, "shop_events").agg(
        F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"))
    days = span.select(F.explode(F.sequence(micros_to_utc_date("lo"), micros_to_utc_date("hi"))).alias("d"))
    dow = F.dayofweek("d")
    series = F.array_compact(F.array(
        F.lit("daily"),
        F.when(dow == 1, F.lit("weekly_sunday")),
        F.when(F.col("d") == F.last_day("d"), F.lit("month_end")),
        F.when(F.dayofmonth("d") == 1, F.lit("month_start")),
        F.when(dow.between(2, 6), F.lit("business_day")),
        F.when((F.month("d") == 12) & (F.dayofmonth("d") == 31), F.lit("year_end")),
    ))
    return days.select(F.explode(series).alias("series"), "d")


# Weekday columns of the week-by-day report, Sunday first (day_of_week 1 to 7).
WEEKDAY_COLUMNS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def weekly_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per trading week with one column per weekday and the week's total.

    Orders are aggregated per date first (a few hundred rows a year), mapped to their
    trading week and weekday through the broadcast calendar, then the weekday level is
    turned into columns. A weekday without orders shows 0.0; null revenues are skipped.
    """
    daily = distinct_by_key(
        read_table(spark, data_dir, "purchases").select(
            "order_id", "transaction_timestamp", "purchase_revenue_in_usd"), ["order_id"]
    ).groupBy(micros_to_utc_date("transaction_timestamp").alias("date")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("purchase_revenue_in_usd"), F.lit(0.0)).alias("revenue"))
    cal = calendar_for_join(spark, data_dir, "year_and_week", "year_and_week_sort", "day_of_week")
    days = daily.join(cal, "date")
    wide = unstack(days, ["year_and_week", "year_and_week_sort"], "day_of_week", "revenue", list(range(1, 8)))
    wide = wide.select("year_and_week", "year_and_week_sort",
                       *[F.coalesce(F.col(str(i + 1)), F.lit(0.0)).alias(n) for i, n in enumerate(WEEKDAY_COLUMNS)])
    orders = days.groupBy("year_and_week").agg(F.sum("orders").alias("orders"))
    return row_totals(wide, WEEKDAY_COLUMNS, "week_total").join(orders, "year_and_week")
