import pytest
from pyspark.sql import functions as F

from kestrel.operators.joins import dealt_join
from kestrel.plans import orders, orders_sql, sales, sales_sql
from tests.oracle import assert_matches_sql

CASES = [
    (orders.order_date_anchors, orders_sql.ORDER_DATE_ANCHORS_SQL),
    (orders.purchase_minmax, orders_sql.PURCHASE_MINMAX_SQL),
    (orders.flatten_purchase_lines, orders_sql.FLATTEN_PURCHASE_LINES_SQL),
    (orders.order_item_matrix, orders_sql.ORDER_ITEM_MATRIX_SQL),
    (orders.order_items_long, orders_sql.ORDER_ITEMS_LONG_SQL),
    (orders.load_purchase_history, orders_sql.LOAD_PURCHASE_HISTORY_SQL),
    (orders.purchase_describe, orders_sql.PURCHASE_DESCRIBE_SQL),
    (orders.purchases_profile, orders_sql.PURCHASES_PROFILE_SQL),
    (orders.customer_value_rank, orders_sql.CUSTOMER_VALUE_RANK_SQL),
    (orders.top_customers, orders_sql.TOP_CUSTOMERS_SQL),
    (orders.fill_missing_revenue, orders_sql.FILL_MISSING_REVENUE_SQL),
    (orders.customer_year_comparison, orders_sql.CUSTOMER_YEAR_COMPARISON_SQL),
    (orders.order_median_mode, orders_sql.ORDER_MEDIAN_MODE_SQL),
    (orders.orders_above_mean, orders_sql.ORDERS_ABOVE_MEAN_SQL),
    (orders.email_domain_counts, orders_sql.EMAIL_DOMAIN_COUNTS_SQL),
    (orders.order_size_labels, orders_sql.ORDER_SIZE_LABELS_SQL),
    (orders.cohort_retention, orders_sql.COHORT_RETENTION_SQL),
    (orders.order_total_audit, orders_sql.ORDER_TOTAL_AUDIT_SQL),
    (orders.next_week_orders, orders_sql.NEXT_WEEK_ORDERS_SQL),
    (sales.sales_fact_table, sales_sql.SALES_FACT_TABLE_SQL),
    (orders.revenue_regression_metrics, orders_sql.REVENUE_REGRESSION_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_purchase_history_modes(spark, mid_dir, small_dir, tmp_path):
    table = str(tmp_path / "purchases")
    first = orders.load_purchase_history(spark, small_dir, "create_only", table).count()
    with pytest.raises(Exception):
        orders.load_purchase_history(spark, mid_dir, "create_only", table)
    assert spark.read.parquet(table).count() == first
    replaced = orders.load_purchase_history(spark, mid_dir, "replace", table).count()
    assert replaced == spark.read.parquet(f"{mid_dir}/purchases.parquet").select("order_id").distinct().count()
    with pytest.raises(ValueError):
        orders.load_purchase_history(spark, mid_dir, "append", table)


def test_item_matrix_columns_sum_to_quantities(spark, mid_dir):
    ids = orders.item_ids(spark, mid_dir)
    m = orders.order_item_matrix(spark, mid_dir).select("order_id", sum(F.col(i) for i in ids).alias("s"))
    q = orders.orders(spark, mid_dir, "items").select(
        "order_id", F.aggregate("items", F.lit(0).cast("bigint"),
                                lambda a, x: a + F.coalesce(x["quantity"], F.lit(0).cast("bigint"))).alias("q"))
    assert m.join(q, "order_id").filter("s <> q").count() == 0


def test_dealt_join_pairs_rows_of_crowded_keys_once(spark):
    left = spark.createDataFrame([("hot", i) for i in range(70)] + [("cold", 1), (None, 2)], "k string, a int")
    right = spark.createDataFrame([("hot", i) for i in range(45)] + [("cold", 1), ("cold", 3), (None, 2)], "k string, b int")
    rows = [tuple(r) for r in dealt_join(left, right, ["k"], block_rows=10).collect()]
    expected = [("hot", a, b) for a in range(70) for b in range(45)] + [("cold", 1, 1), ("cold", 1, 3)]
    assert sorted(rows) == sorted(expected)


def test_catalogues_of_more_than_a_thousand_items(spark, small_dir, tmp_path):
    lookup = spark.read.parquet(f"{small_dir}/item_lookup.parquet")
    more = spark.range(1001).select(F.concat(F.lit("X"), "id").alias("item_id"), F.lit("x").alias("name"), F.lit(1.0).alias("price"))
    lookup.unionByName(more).write.parquet(str(tmp_path / "item_lookup.parquet"))
    some = spark.read.parquet(f"{small_dir}/purchases.parquet").limit(20)
    some.write.parquet(str(tmp_path / "purchases.parquet"))
    ids = some.select("order_id").distinct().count()
    long = orders.order_items_long(spark, str(tmp_path))
    bought = some.dropDuplicates(["order_id"]).select(F.explode("items").alias("i")).agg(F.sum("i.quantity")).first()[0]
    assert (long.count(), long.agg(F.sum("quantity")).first()[0]) == (ids * 1013, bought)
    assert orders.revenue_regression_metrics(spark, str(tmp_path)).first()["rows"] <= ids
    assert len(orders.item_ids(spark, str(tmp_path))) == 1013
