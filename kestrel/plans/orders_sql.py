"""Expected-result SQL (DuckDB dialect) for the order jobs, used to test them."""

# One row per order id (rows sharing an id are exact copies).
_ORDERS = "(SELECT DISTINCT ON (order_id) * FROM purchases)"

NORM_EMAIL = "lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))"

_ODATE = "CAST(make_timestamp(transaction_timestamp) AS DATE)"

ORDER_DATE_ANCHORS_SQL = f"""
WITH o AS (SELECT order_id, {_ODATE} AS d FROM {_ORDERS})
SELECT order_id, d,
  CAST(last_day(d + 1) AS DATE) AS next_month_end,
  CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) AS prev_month_end,
  CAST(date_trunc('quarter', d + 1) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS next_quarter_end,
  CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) AS prev_quarter_end,
  CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE) AS next_quarter_begin,
  CAST(date_trunc('quarter', d - 1) AS DATE) AS prev_quarter_begin,
  make_date(year(d + 1), 12, 31) AS next_year_end,
  make_date(year(d) + 1, 1, 1) AS next_year_begin,
  CAST(d + INTERVAL 1 MONTH AS DATE) AS plus_one_month
FROM o
"""

PURCHASE_MINMAX_SQL = f"""
WITH o AS (SELECT order_id, purchase_revenue_in_usd AS revenue FROM {_ORDERS}
           WHERE purchase_revenue_in_usd IS NOT NULL),
s AS (SELECT min(revenue) AS mn, max(revenue) AS mx FROM o)
SELECT order_id, revenue,
  CASE WHEN mx = mn THEN 0.0 ELSE round_even(0.0 + (revenue - mn) / (mx - mn) * 100.0, 2) END AS scaled
FROM o, s
"""

FLATTEN_PURCHASE_LINES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT order_id, email, transaction_timestamp, unnest(items) AS it,
             unnest(generate_series(1, len(items))) AS line_no FROM p)
SELECT order_id, CAST(line_no AS INTEGER) AS line_no, it.item_id AS item_id, it.coupon AS coupon,
       it.quantity AS quantity, it.price_in_usd AS price_in_usd,
       it.item_revenue_in_usd AS item_revenue_in_usd, k.name AS item_name, k.price AS list_price,
       {NORM_EMAIL} AS email, make_timestamp(transaction_timestamp) AS transaction_ts
FROM l LEFT JOIN item_lookup k ON k.item_id = it.item_id
"""

_ITEM_COLUMNS = ["MT_CLASSIC_T", "MT_CLASSIC_F", "MT_CLASSIC_Q", "MT_CLASSIC_K", "MT_LUXE_F",
                 "MT_LUXE_Q", "MT_LUXE_K", "PL_MEMORY_S", "PL_MEMORY_K", "PL_FEATHER_S",
                 "PL_FEATHER_K", "TP_COOL_Q"]


def _qty(item: str) -> str:
    return (f"CAST(coalesce(list_sum(list_transform(list_filter(items, lambda x: x.item_id = '{item}'), "
            f"lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT)")


ORDER_ITEM_MATRIX_SQL = f"""
WITH o AS (SELECT *, {NORM_EMAIL} AS e FROM {_ORDERS}),
u AS (SELECT {NORM_EMAIL} AS e, min(user_id) AS user_id FROM user_profiles
      WHERE email IS NOT NULL GROUP BY 1)
SELECT o.order_id, u.user_id, o.transaction_timestamp, o.total_item_quantity,
       o.purchase_revenue_in_usd, o.unique_items,
       {", ".join(f'{_qty(i)} AS "{i}"' for i in _ITEM_COLUMNS)}
FROM o LEFT JOIN u ON u.e = o.e
"""

ORDER_ITEMS_LONG_SQL = f"""
WITH o AS (SELECT order_id, items FROM {_ORDERS})
SELECT o.order_id, k.item_id,
  CAST(coalesce(list_sum(list_transform(list_filter(o.items, lambda x: x.item_id = k.item_id),
                                        lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS quantity
FROM o CROSS JOIN item_lookup k
"""

LOAD_PURCHASE_HISTORY_SQL = f"""
SELECT order_id, email, make_timestamp(transaction_timestamp) AS transaction_ts,
       total_item_quantity, purchase_revenue_in_usd, unique_items,
       CAST(len(items) AS INTEGER) AS item_count
FROM {_ORDERS}
"""

PURCHASE_DESCRIBE_SQL = f"""
WITH o AS (SELECT purchase_revenue_in_usd AS r, CAST(total_item_quantity AS DOUBLE) AS q FROM {_ORDERS}),
s AS (
  SELECT CAST(count(r) AS DOUBLE) AS rc, avg(r) AS rm, stddev_samp(r) AS rs, min(r) AS rmin,
         quantile_cont(r, 0.25) AS r25, quantile_cont(r, 0.5) AS r50, quantile_cont(r, 0.75) AS r75,
         max(r) AS rmax,
         CAST(count(q) AS DOUBLE) AS qc, avg(q) AS qm, stddev_samp(q) AS qs, min(q) AS qmin,
         quantile_cont(q, 0.25) AS q25, quantile_cont(q, 0.5) AS q50, quantile_cont(q, 0.75) AS q75,
         max(q) AS qmax
  FROM o
)
SELECT 'count' AS statistic, rc AS revenue, qc AS quantity FROM s
UNION ALL SELECT 'mean', rm, qm FROM s
UNION ALL SELECT 'std', rs, qs FROM s
UNION ALL SELECT 'min', rmin, qmin FROM s
UNION ALL SELECT 'p25', r25, q25 FROM s
UNION ALL SELECT 'p50', r50, q50 FROM s
UNION ALL SELECT 'p75', r75, q75 FROM s
UNION ALL SELECT 'max', rmax, qmax FROM s
"""

PURCHASES_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE order_id IS NULL) AS n1, count(DISTINCT order_id) AS d1,
    count(*) FILTER (WHERE email IS NULL) AS n2, count(DISTINCT email) AS d2,
    count(*) FILTER (WHERE transaction_timestamp IS NULL) AS n3, count(DISTINCT transaction_timestamp) AS d3,
    count(*) FILTER (WHERE total_item_quantity IS NULL) AS n4, count(DISTINCT total_item_quantity) AS d4,
    count(*) FILTER (WHERE purchase_revenue_in_usd IS NULL) AS n5, count(DISTINCT purchase_revenue_in_usd) AS d5,
    count(*) FILTER (WHERE unique_items IS NULL) AS n6, count(DISTINCT unique_items) AS d6,
    count(*) FILTER (WHERE items IS NULL) AS n7, count(DISTINCT items) AS d7
  FROM purchases
),
l AS (
  SELECT 'order_id' AS column_name, 'bigint' AS data_type, 1 AS position, n AS rows, n1 AS nulls, d1 AS distinct_values FROM c
  UNION ALL SELECT 'email', 'string', 2, n, n2, d2 FROM c
  UNION ALL SELECT 'transaction_timestamp', 'bigint', 3, n, n3, d3 FROM c
  UNION ALL SELECT 'total_item_quantity', 'bigint', 4, n, n4, d4 FROM c
  UNION ALL SELECT 'purchase_revenue_in_usd', 'double', 5, n, n5, d5 FROM c
  UNION ALL SELECT 'unique_items', 'bigint', 6, n, n6, d6 FROM c
  UNION ALL SELECT 'items', 'array<struct<coupon:string,item_id:string,item_name:string,item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>>', 7, n, n7, d7 FROM c
)
SELECT column_name, data_type, CAST(position AS INTEGER) AS position, rows, nulls, distinct_values,
       distinct_values = rows AND nulls = 0 AS is_unique
FROM l
"""

_CUSTOMERS = f"""(SELECT {NORM_EMAIL} AS customer, purchase_revenue_in_usd, transaction_timestamp
                 FROM {_ORDERS} WHERE email IS NOT NULL)"""

CUSTOMER_VALUE_RANK_SQL = f"""
WITH c AS (SELECT customer, count(*) AS orders, coalesce(sum(purchase_revenue_in_usd), 0.0) AS revenue
           FROM {_CUSTOMERS} GROUP BY 1)
SELECT customer, orders, revenue,
       (rank() OVER (ORDER BY revenue DESC)
        + (count(*) OVER (PARTITION BY revenue) - 1) / 2.0) AS rank
FROM c
"""

TOP_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer, coalesce(sum(purchase_revenue_in_usd), 0.0) AS lifetime, count(*) AS orders
           FROM {_CUSTOMERS} GROUP BY 1)
SELECT customer, lifetime, orders, CAST(row_number() OVER (ORDER BY lifetime DESC, customer) AS INTEGER) AS rank
FROM c ORDER BY lifetime DESC, customer LIMIT 12
"""

FILL_MISSING_REVENUE_SQL = f"""
WITH o AS (SELECT order_id, purchase_revenue_in_usd AS r FROM {_ORDERS})
SELECT order_id, coalesce(r, (SELECT avg(r) FROM o)) AS revenue, r IS NULL AS filled FROM o
"""

CUSTOMER_YEAR_COMPARISON_SQL = f"""
WITH c AS (SELECT customer, CAST(make_timestamp(transaction_timestamp) AS DATE) AS d FROM {_CUSTOMERS}),
a AS (SELECT customer, count(*) AS orders_a FROM c WHERE d BETWEEN DATE '2024-01-28' AND DATE '2025-01-25' GROUP BY 1),
b AS (SELECT customer, count(*) AS orders_b FROM c WHERE d BETWEEN DATE '2025-01-26' AND DATE '2026-01-31' GROUP BY 1)
SELECT coalesce(a.customer, b.customer) AS customer, coalesce(orders_a, 0) AS orders_a,
       coalesce(orders_b, 0) AS orders_b,
       CASE WHEN a.customer IS NOT NULL AND b.customer IS NOT NULL THEN 'both'
            WHEN a.customer IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM a FULL OUTER JOIN b ON a.customer = b.customer
"""

ORDER_MEDIAN_MODE_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS}),
m AS (SELECT median(purchase_revenue_in_usd) AS median_revenue FROM o),
q AS (SELECT total_item_quantity AS v, count(*) AS c FROM o WHERE total_item_quantity IS NOT NULL GROUP BY 1),
t AS (SELECT list_sort(list(v)) AS modes, max(c) AS mode_count FROM q WHERE c = (SELECT max(c) FROM q))
SELECT median_revenue, modes, mode_count FROM m, t
"""

ORDERS_ABOVE_MEAN_SQL = f"""
WITH o AS (SELECT purchase_revenue_in_usd AS r FROM {_ORDERS} WHERE purchase_revenue_in_usd IS NOT NULL),
s AS (SELECT count(*) FILTER (WHERE r >= (SELECT avg(r) FROM o)) AS hi, count(*) AS n FROM o)
SELECT 'at_or_above' AS segment, hi AS orders, hi / n AS share FROM s
UNION ALL SELECT 'below', n - hi, (n - hi) / n FROM s
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH o AS (SELECT {NORM_EMAIL} AS e FROM {_ORDERS} WHERE email IS NOT NULL)
SELECT split_part(e, '@', -1) AS domain, count(*) AS orders, count(DISTINCT e) AS customers
FROM o WHERE contains(e, '@') GROUP BY 1
"""

ORDER_SIZE_LABELS_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS})
SELECT order_id,
  CASE WHEN purchase_revenue_in_usd IS NULL THEN 'unknown'
       WHEN purchase_revenue_in_usd >= 2000 THEN 'large'
       WHEN total_item_quantity >= 4 THEN 'bulk'
       WHEN len(list_filter(items, lambda x: x.coupon IS NOT NULL)) > 0 THEN 'promo'
       ELSE 'standard' END AS label,
  CAST(hour(make_timestamp(transaction_timestamp)) AS INTEGER) AS hour,
  hour(make_timestamp(transaction_timestamp)) < 6 AS night
FROM o
"""

REVENUE_REGRESSION_METRICS_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS} WHERE purchase_revenue_in_usd IS NOT NULL),
l AS (SELECT order_id, unnest(items) AS it FROM o),
p AS (SELECT l.order_id, sum(coalesce(it.quantity * k.price, 0.0)) AS pred
      FROM l LEFT JOIN item_lookup k ON k.item_id = it.item_id GROUP BY 1),
r AS (SELECT o.purchase_revenue_in_usd AS y, coalesce(p.pred, 0.0) AS pred
      FROM o LEFT JOIN p ON p.order_id = o.order_id),
s AS (SELECT count(*) AS rows, avg((y - pred) * (y - pred)) AS mse, avg(abs(y - pred)) AS mae,
             sum((y - pred) * (y - pred)) AS sse,
             sum((y - (SELECT avg(y) FROM r)) * (y - (SELECT avg(y) FROM r))) AS sst FROM r)
SELECT rows, mse, sqrt(mse) AS rmse, mae, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2 FROM s
"""

NEXT_WEEK_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, {NORM_EMAIL} AS customer, purchase_revenue_in_usd AS revenue,
                  {_ODATE} - CAST(dayofweek({_ODATE}) AS INTEGER) AS week FROM {_ORDERS})
SELECT a.customer, a.week AS week_1, a.order_id AS order_id_week_1, a.revenue AS revenue_week_1,
       b.order_id AS order_id_week_2, b.revenue AS revenue_week_2
FROM o a JOIN o b ON a.customer = b.customer AND b.week = a.week + 7
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT {NORM_EMAIL} AS customer, CAST(date_trunc('month', {_ODATE}) AS DATE) AS month,
                  purchase_revenue_in_usd AS revenue FROM {_ORDERS} WHERE email IS NOT NULL),
c AS (SELECT customer, min(month) AS cohort_month FROM o GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT customer) AS customers, count(*) AS orders, coalesce(sum(revenue), 0.0) AS revenue,
       count(DISTINCT customer) / (SELECT count(*) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS retention
FROM o JOIN c USING (customer) GROUP BY cohort_month, month
"""

ORDER_TOTAL_AUDIT_SQL = f"""
WITH l AS (SELECT order_id, purchase_revenue_in_usd AS revenue,
                  coalesce(list_sum(list_transform(items, lambda x: x.item_revenue_in_usd)), 0.0) AS lines_revenue,
                  total_item_quantity AS quantity,
                  CAST(coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0) AS BIGINT) AS lines_quantity, unique_items,
                  CAST(list_unique(list_transform(items, lambda x: x.item_id)) AS BIGINT) AS lines_items FROM {_ORDERS})
SELECT * FROM l WHERE revenue IS NULL OR abs(revenue - lines_revenue) > 0.005 OR quantity <> lines_quantity OR unique_items <> lines_items
"""
