"""Order (purchase) jobs of the bedding shop: lines, matrices, summaries and customer views.

Landed order files may repeat an order; rows sharing an ``order_id`` are exact copies,
so every job first keeps one row per order id (one shuffle on the id). Customers are
identified by e-mail, trimmed and lower-cased. Per-customer aggregates combine map-side,
so a customer with a very large share of the orders does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import dates
from kestrel.functions.text import email_domain, normalize_email
from kestrel.operators.dedupe import distinct_by_key
from kestrel.operators.joins import broadcast_if_small, dealt_join, outer_join_indicator
from kestrel.operators.ml import minmax_rescale
from kestrel.operators.ordering import average_rank, top_n
from kestrel.operators.stats import all_modes, exact_median, exact_percentiles
from kestrel.session import new_output_dir, shared_dir
from kestrel.sources.tables import PURCHASES_DDL, read_table

# Column order of the shop's catalogue items in per-item tables; items not listed here
# follow in id order.
CATALOGUE_ORDER = ["MT_CLASSIC_T", "MT_CLASSIC_F", "MT_CLASSIC_Q", "MT_CLASSIC_K", "MT_LUXE_F",
                   "MT_LUXE_Q", "MT_LUXE_K", "PL_MEMORY_S", "PL_MEMORY_K", "PL_FEATHER_S",
                   "PL_FEATHER_K", "TP_COOL_Q"]


def orders(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per order id with the chosen columns (all when none are named)."""
    df = read_table(spark, data_dir, "purchases")
    df = df.select("order_id", *[c for c in cols if c != "order_id"]) if cols else df
    return distinct_by_key(df, ["order_id"])


def item_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Catalogue item ids in column order; only ids, for tables with a column or feature per item."""
    ids = {r.item_id for r in read_table(spark, data_dir, "item_lookup").select("item_id").distinct().collect()}
    known = [i for i in CATALOGUE_ORDER if i in ids]
    return known + sorted(i for i in ids if i not in CATALOGUE_ORDER and i is not None)


def item_quantity(items: Column, item_id: str | Column) -> Column:
    """Sum of ``quantity`` over the elements of ``items`` with this id (0 when none)."""
    matching = F.filter(items, lambda x: x["item_id"] == F.lit(item_id))
    return F.aggregate(matching, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))


def order_date_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order date rolled to neighbouring month, quarter and year boundaries."""
    d = F.col("d")
    return orders(spark, data_dir, "transaction_timestamp").select(
        "order_id", dates.micros_to_utc_date("transaction_timestamp").alias("d")
    ).select(
        "order_id", "d",
        dates.next_month_end(d).alias("next_month_end"),
        dates.prev_month_end(d).alias("prev_month_end"),
        dates.next_quarter_end(d).alias("next_quarter_end"),
        dates.prev_quarter_end(d).alias("prev_quarter_end"),
        dates.next_quarter_begin(d).alias("next_quarter_begin"),
        dates.prev_quarter_begin(d).alias("prev_quarter_begin"),
        dates.next_year_end(d).alias("next_year_end"),
        dates.next_year_begin(d).alias("next_year_begin"),
        dates.plus_months(d, 1).alias("plus_one_month"),
    )


def purchase_minmax(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 100.0,
                    digits: int = 2) -> DataFrame:
    """Order revenue rescaled linearly onto [lo, hi], rounded half to even."""
    known = orders(spark, data_dir, "purchase_revenue_in_usd").filter(
        F.col("purchase_revenue_in_usd").isNotNull())
    scaled = minmax_rescale(known, "purchase_revenue_in_usd", lo, hi, digits)
    return known.select("order_id", F.col("purchase_revenue_in_usd").alias("revenue"), scaled.alias("scaled"))


def flatten_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced row per order line, named and list-priced from the item lookup."""
    lookup = broadcast_if_small(read_table(spark, data_dir, "item_lookup").select(
        F.col("item_id").alias("_lookup_id"), F.col("name").alias("item_name"),
        F.col("price").alias("list_price")))
    # Repeated orders are exact copies, so the projection can be de-duplicated directly.
    orders_ = read_table(spark, data_dir, "purchases").select(
        "order_id", "email", "transaction_timestamp", "items").distinct()
    lines = orders_.select("order_id", "email", "transaction_timestamp",
                           F.posexplode("items").alias("_pos", "_item"))
    joined = lines.join(lookup, F.col("_item.item_id") == F.col("_lookup_id"), "left")
    return joined.select(
        "order_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.item_id").alias("item_id"), F.col("_item.coupon").alias("coupon"),
        F.col("_item.quantity").alias("quantity"), F.col("_item.price_in_usd").alias("price_in_usd"),
        F.col("_item.item_revenue_in_usd").alias("item_revenue_in_usd"),
        "item_name", "list_price",
        normalize_email("email").alias("email"),
        dates.micros_to_ts("transaction_timestamp").alias("transaction_ts"),
    )


def _user_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "user_profiles").select("user_id", "email")
    return (users.select("user_id", normalize_email("email").alias("_email"))
            .filter(F.col("_email").isNotNull())
            .groupBy("_email").agg(F.min("user_id").alias("user_id")))


def with_user_id(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``rows`` with the user whose e-mail equals their normalised ``_email``, null if none does."""
    users = _user_by_email(spark, data_dir)
    # Rows without an e-mail cannot match; they skip the join so that their null key
    # does not pile up in one shuffle partition.
    with_email = rows.filter(F.col("_email").isNotNull()).join(users, "_email", "left")
    without = rows.filter(F.col("_email").isNull()).withColumn("user_id", F.lit(None).cast("string"))
    return with_email.unionByName(without)


def _order_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = item_ids(spark, data_dir)
    base = orders(spark, data_dir).withColumn("_email", normalize_email("email"))
    return with_user_id(base, spark, data_dir).select(
        "order_id", "user_id", "transaction_timestamp", "total_item_quantity",
        "purchase_revenue_in_usd", "unique_items",
        *[item_quantity(F.col("items"), i).alias(i) for i in ids],
    )


def order_item_matrix(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The transactions table: one row per order, its user and a quantity column per item.

    Written to ``table_dir`` (a new folder under the shared folder by default) and
    returned as read back from there.
    """
    out = table_dir or new_output_dir(spark, "transactions")
    _order_matrix(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def order_items_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-item quantity matrix unpivoted: one row per order and catalogue item."""
    catalogue = (read_table(spark, data_dir, "item_lookup").where(F.col("item_id").isNotNull())
                 .agg(F.collect_set("item_id").alias("catalogue")).withColumn("_k", F.lit(1)))
    # The catalogue is one row, so joining it on a constant is a one-row broadcast.
    return (orders(spark, data_dir, "items").withColumn("_k", F.lit(1)).join(F.broadcast(catalogue), "_k")
            .select("order_id", "items", F.explode("catalogue").alias("item_id"))
            .select("order_id", "item_id", item_quantity(F.col("items"), F.col("item_id")).alias("quantity")))


def purchase_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = spark.read.schema(PURCHASES_DDL).parquet(f"{data_dir.rstrip('/')}/purchases.parquet")
    return distinct_by_key(landed, ["order_id"]).select(
        "order_id", "email", dates.micros_to_ts("transaction_timestamp").alias("transaction_ts"),
        "total_item_quantity", "purchase_revenue_in_usd", "unique_items",
        F.size("items").cast("int").alias("item_count"))


def load_purchase_history(spark: SparkSession, data_dir: str, mode: str = "replace",
                          table_dir: str | None = None) -> DataFrame:
    """Create the purchases table from landed order files.

    ``mode='replace'`` leaves exactly these rows whatever the table held before;
    ``mode='create_only'`` fails, leaving the table unchanged, when it already exists.
    """
    if mode not in ("replace", "create_only"):
        raise ValueError("mode must be 'replace' or 'create_only'")
    out = table_dir or new_output_dir(spark, "purchase_history")
    writer = purchase_history_rows(spark, data_dir).write
    writer.mode("overwrite" if mode == "replace" else "errorifexists").parquet(out)
    return spark.read.parquet(out)


def describe(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """count, mean, std (n - 1), min, exact quartiles and max of several numeric columns.

    ``cols`` maps an input column to its output name. The columns are stacked into
    (column, value) rows so one aggregate and one percentile pass serve all of them.
    Output: ``statistic`` then one double column per output name.
    """
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("_col"), F.col(c).cast("double").alias("_v")) for c, name in cols.items()])))
    basic = long.groupBy("_col").agg(
        F.count("_v").cast("double").alias("count"), F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    quart = exact_percentiles(long, "_v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], keys=["_col"])
    per_col = basic.join(quart, "_col", "left")
    tall = per_col.select("_col", F.inline(F.array(*[
        F.struct(F.lit(st).alias("statistic"), F.col(st).cast("double").alias("_x")) for st in stats])))
    return tall.groupBy("statistic").pivot("_col", list(cols.values())).agg(F.first("_x"))


def purchase_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of order revenue and quantity."""
    df = orders(spark, data_dir, "purchase_revenue_in_usd", "total_item_quantity")
    return describe(df, {"purchase_revenue_in_usd": "revenue", "total_item_quantity": "quantity"})


def purchases_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and distinct count of every top-level purchases column, in one scan."""
    df = read_table(spark, data_dir, "purchases")
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"),
                 F.count_distinct(F.col(f.name)).alias(f"_d{i}")]
    summary = df.agg(*aggs)
    per_column = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(i + 1).alias("position"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"))
        for i, f in enumerate(fields)
    ]
    long = summary.select(F.inline(F.array(*per_column)))
    return long.withColumn("is_unique", (F.col("distinct_values") == F.col("rows")) & (F.col("nulls") == 0))


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (orders(spark, data_dir, "email", "purchase_revenue_in_usd", "transaction_timestamp")
            .withColumn("customer", normalize_email("email"))
            .filter(F.col("customer").isNotNull()))


def _lifetime(spark: SparkSession, data_dir: str, revenue_name: str) -> DataFrame:
    return _customers(spark, data_dir).groupBy("customer").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("purchase_revenue_in_usd"), F.lit(0.0)).alias(revenue_name))


def customer_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by lifetime revenue, tied ranks averaged (descending)."""
    shared_dir(spark)
    # Saved once: ranks are joined back on the totals, and sums of doubles may differ when computed again.
    lifetime = _lifetime(spark, data_dir, "revenue").checkpoint()
    return average_rank(lifetime, "revenue", "rank").select("customer", "orders", "revenue", "rank")


def top_customers(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The ``n`` customers with the largest lifetime spend, ties by customer."""
    lifetime = _lifetime(spark, data_dir, "lifetime")
    best = top_n(lifetime, n, [F.col("lifetime").desc(), F.col("customer").asc()])
    return best.select("customer", "lifetime", "orders", "rank")


def fill_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing order revenue filled with the mean of known revenues, flagged."""
    df = orders(spark, data_dir, "purchase_revenue_in_usd")
    mean = df.select(F.avg("purchase_revenue_in_usd")).scalar()
    rev = F.col("purchase_revenue_in_usd")
    return df.select("order_id", F.coalesce(rev, mean).alias("revenue"), rev.isNull().alias("filled"))


def customer_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought in trading year A (2024 - 25), B (2025 - 26) or both."""
    c = _customers(spark, data_dir).withColumn("d", dates.micros_to_utc_date("transaction_timestamp"))
    in_a = F.col("d").between(F.lit("2024-01-28").cast("date"), F.lit("2025-01-25").cast("date"))
    in_b = F.col("d").between(F.lit("2025-01-26").cast("date"), F.lit("2026-01-31").cast("date"))
    a = c.filter(in_a).groupBy("customer").agg(F.count("*").alias("orders_a"))
    b = c.filter(in_b).groupBy("customer").agg(F.count("*").alias("orders_b"))
    both = outer_join_indicator(a, b, ["customer"])
    return both.select("customer", F.coalesce("orders_a", F.lit(0)).alias("orders_a"),
                       F.coalesce("orders_b", F.lit(0)).alias("orders_b"), "side")


def order_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median revenue and all most frequent order sizes."""
    df = orders(spark, data_dir, "purchase_revenue_in_usd", "total_item_quantity").withColumn(
        "_g", F.lit(0))
    median = exact_median(df, "purchase_revenue_in_usd", "median_revenue", keys=["_g"])
    modes = all_modes(df, "total_item_quantity", keys=["_g"])
    one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return (one.join(median, "_g", "left").join(modes, "_g", "left")
            .select("median_revenue", "modes", "mode_count"))


def orders_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at or above the mean revenue against the rest, with shares."""
    known = orders(spark, data_dir, "purchase_revenue_in_usd").filter(
        F.col("purchase_revenue_in_usd").isNotNull())
    mean = known.select(F.avg("purchase_revenue_in_usd")).scalar()
    above = F.col("purchase_revenue_in_usd") >= mean
    counts = known.agg(F.count_if(above).alias("at_or_above"), F.count_if(~above).alias("below"),
                       F.count("*").alias("_all"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("at_or_above").alias("segment"), F.col("at_or_above").alias("orders"),
                 F.try_divide("at_or_above", "_all").alias("share")),
        F.struct(F.lit("below").alias("segment"), F.col("below").alias("orders"),
                 F.try_divide("below", "_all").alias("share")),
    )))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and distinct customers per e-mail domain."""
    df = orders(spark, data_dir, "email").select(
        email_domain("email").alias("domain"), normalize_email("email").alias("_customer"))
    per_customer = df.filter(F.col("domain").isNotNull()).groupBy("domain", "_customer").agg(
        F.count("*").alias("_n"))
    return per_customer.groupBy("domain").agg(F.sum("_n").alias("orders"), F.count("*").alias("customers"))


def order_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order labelled by ordered size rules (first match wins), with its UTC hour."""
    df = orders(spark, data_dir, "purchase_revenue_in_usd", "total_item_quantity", "items",
                "transaction_timestamp")
    rev = F.col("purchase_revenue_in_usd")
    has_coupon = F.exists("items", lambda x: x["coupon"].isNotNull())
    label = (F.when(rev.isNull(), "unknown").when(rev >= 2000, "large")
             .when(F.col("total_item_quantity") >= 4, "bulk")
             .when(has_coupon, "promo").otherwise("standard"))
    hour = dates.micros_to_utc_hour("transaction_timestamp")
    return df.select("order_id", label.alias("label"), hour.alias("hour"), (hour < 6).alias("night"))


def list_price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known revenue of each order and ``prediction``, the sum of quantity times list price."""
    lines = orders(spark, data_dir, "purchase_revenue_in_usd", "items").filter(
        F.col("purchase_revenue_in_usd").isNotNull()).select(
        "order_id", "purchase_revenue_in_usd", F.explode_outer("items").alias("_item"))
    prices = read_table(spark, data_dir, "item_lookup").select(F.col("item_id").alias("_id"), "price")
    return (lines.join(prices, F.col("_item.item_id") == F.col("_id"), "left")
            .groupBy("order_id", "purchase_revenue_in_usd")
            .agg(F.coalesce(F.sum(F.col("_item.quantity") * F.col("price")), F.lit(0.0)).alias("prediction")))


def revenue_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual metrics of the list-price predictor (sum of quantity times list price)."""
    scored = list_price_prediction(spark, data_dir)
    rev = F.col("purchase_revenue_in_usd")
    res = rev - F.col("prediction")
    mean = scored.select(F.avg(rev)).scalar()
    m = scored.agg(
        F.count("*").alias("rows"), F.avg(res * res).alias("mse"), F.avg(F.abs(res)).alias("mae"),
        F.sum(res * res).alias("_sse"), F.sum((rev - mean) * (rev - mean)).alias("_sst"))
    return m.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def next_week_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of orders of one customer, the second in the week (from Sunday) after the first's."""
    day = dates.micros_to_utc_date("transaction_timestamp")
    placed = (orders(spark, data_dir, "email", "transaction_timestamp", "purchase_revenue_in_usd")
              .select(normalize_email("email").alias("customer"), F.date_sub(day, F.dayofweek(day) - 1).alias("week"),
                      "order_id", F.col("purchase_revenue_in_usd").alias("revenue"))
              .where(F.col("customer").isNotNull()))

    def side(shift: int, name: str) -> DataFrame:
        return placed.select("customer", F.date_add("week", shift).alias("week_1"),
                             F.col("order_id").alias(f"order_id_{name}"), F.col("revenue").alias(f"revenue_{name}"))

    return dealt_join(side(0, "week_1"), side(-7, "week_2"), ["customer", "week_1"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, by months since then."""
    month = F.trunc(dates.micros_to_utc_date("transaction_timestamp"), "month")
    # One row per customer and month, however many orders a customer places.
    active = (orders(spark, data_dir, "email", "transaction_timestamp", "purchase_revenue_in_usd")
              .select(normalize_email("email").alias("customer"), month.alias("month"), F.col("purchase_revenue_in_usd").alias("revenue"))
              .where(F.col("customer").isNotNull())
              .groupBy("customer", "month").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("customer"))
    per_month = (active.withColumn("cohort_month", cohort)
                 .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
                 .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"),
                      F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("retention", F.col("customers") / everyone)


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose revenue, quantity or number of items disagrees with their own lines."""
    def total(field: str, zero: Column) -> Column:
        return F.aggregate("items", zero, lambda acc, x: acc + F.coalesce(x[field], zero))

    audited = orders(spark, data_dir, "purchase_revenue_in_usd", "total_item_quantity", "unique_items", "items").select(
        "order_id", F.col("purchase_revenue_in_usd").alias("revenue"),
        total("item_revenue_in_usd", F.lit(0.0)).alias("lines_revenue"), F.col("total_item_quantity").alias("quantity"),
        total("quantity", F.lit(0).cast("bigint")).alias("lines_quantity"), "unique_items",
        F.size(F.array_compact(F.array_distinct("items.item_id"))).cast("bigint").alias("lines_items"))
    return audited.where(F.col("revenue").isNull() | (F.abs(F.col("revenue") - F.col("lines_revenue")) > 0.005)
                         | (F.col("quantity") != F.col("lines_quantity")) | (F.col("unique_items") != F.col("lines_items")))
