"""Expected-result SQL (DuckDB dialect) for the calendar jobs, used to test them.

Each constant reads the data set's tables as views named after them.
"""

# Trading years of the shop data as a VALUES list: label, first Sunday, last Saturday.
SHOP_YEARS_VALUES = """
    ('2024 - 25', DATE '2024-01-28', DATE '2025-01-25'),
    ('2025 - 26', DATE '2025-01-26', DATE '2026-01-31'),
    ('2026 - 27', DATE '2026-02-01', DATE '2027-02-06')
"""


def _calendar_sql(years_values: str, rules_filter: str, from_rules: bool) -> str:
    if from_rules:
        season, half, quarter = "m.season_code", "m.half_code", "CAST(m.quarter_num AS VARCHAR)"
    else:
        season = "CASE WHEN m.trading_month_number <= 6 THEN 'SS' ELSE 'AW' END"
        half = "CASE WHEN m.trading_month_number <= 6 THEN 'H1' ELSE 'H2' END"
        quarter = "CAST((m.trading_month_number + 2) // 3 AS VARCHAR)"
    return f"""
WITH years(year_label, year_start, year_end) AS (VALUES {years_values}),
days AS (
  SELECT year_label, year_start, year_end,
         CAST(unnest(generate_series(CAST(year_start AS TIMESTAMP), CAST(year_end AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS date
  FROM years
),
weeks AS (
  SELECT *, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start
  FROM days
),
numbered AS (
  SELECT *, CAST(1 + datediff('day', year_start, week_start) // 7 AS INTEGER) AS week_number,
         CAST(substr(year_label, 1, 4) AS INTEGER) AS first_year
  FROM weeks
),
joined AS (
  SELECT n.*, m.trading_month_number, m.month_name,
         {season} AS season, {half} AS half, {quarter} AS quarter
  FROM numbered n
  LEFT JOIN (SELECT * FROM trading_months {rules_filter}) m
    ON m.year_label = n.year_label
   AND n.week_number BETWEEN m.week_start_number AND m.week_end_number
)
SELECT date, year_start, year_end, year_label, dayname(date) AS day_name, day_of_week,
       week_start, CAST(week_start + 6 AS DATE) AS week_end, week_number,
       year_label || ' - W' || week_number AS year_and_week,
       CAST(first_year * 100 + week_number AS INTEGER) AS year_and_week_sort,
       CAST(trading_month_number AS INTEGER) AS trading_month_number, month_name,
       min(date) OVER (PARTITION BY year_label, trading_month_number) AS month_start,
       max(date) OVER (PARTITION BY year_label, trading_month_number) AS month_end,
       year_label || ' - ' || (['Feb','Mar','Apr','May','June','July','Aug','Sep','Oct','Nov','Dec','Jan'])[trading_month_number] AS year_and_month,
       CAST(first_year * 100 + trading_month_number AS INTEGER) AS year_and_month_sort,
       CAST(row_number() OVER (PARTITION BY year_label, trading_month_number ORDER BY date) AS INTEGER)
         AS day_of_trading_month,
       year_label || ' - ' || season AS year_and_season,
       year_label || ' - ' || half AS year_and_half,
       year_label || ' - Q' || quarter AS year_and_quarter
FROM joined
"""


TRADING_CALENDAR_SQL = _calendar_sql(
    "('2025 - 26', DATE '2025-01-26', DATE '2026-01-31')",
    "WHERE year_label = '2025 - 26'", from_rules=False)

TRADING_CALENDAR_RULES_SQL = _calendar_sql(SHOP_YEARS_VALUES, "", from_rules=True)

REVENUE_BY_TRADING_MONTH_SQL = f"""
WITH cal AS ({TRADING_CALENDAR_RULES_SQL}),
orders AS (
  SELECT DISTINCT order_id, transaction_timestamp, purchase_revenue_in_usd, total_item_quantity
  FROM purchases
)
SELECT c.year_and_month, c.year_and_month_sort, count(*) AS orders,
       sum(o.purchase_revenue_in_usd) AS revenue, CAST(sum(o.total_item_quantity) AS BIGINT) AS items
FROM orders o JOIN cal c ON c.date = CAST(make_timestamp(o.transaction_timestamp) AS DATE)
GROUP BY 1, 2
"""

EVENTS_BY_TRADING_WEEK_SQL = f"""
WITH cal AS ({TRADING_CALENDAR_RULES_SQL}),
ev AS (SELECT DISTINCT * FROM shop_events)
SELECT c.year_and_week, e.event_name, c.year_and_week_sort, count(*) AS events,
       count(DISTINCT e.user_id) AS users
FROM ev e JOIN cal c ON c.date = CAST(make_timestamp(e.event_timestamp) AS DATE)
GROUP BY 1, 2, 3
"""

EVENT_TYPE_PIVOT_SQL = f"""
WITH cal AS ({TRADING_CALENDAR_RULES_SQL}),
ev AS (SELECT DISTINCT * FROM shop_events)
SELECT c.year_and_week,
       count(*) FILTER (WHERE event_name = 'home') AS home,
       count(*) FILTER (WHERE event_name = 'browse') AS browse,
       count(*) FILTER (WHERE event_name = 'product_view') AS product_view,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE event_name = 'cart') AS cart,
       count(*) FILTER (WHERE event_name = 'checkout') AS checkout,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase,
       count(*) FILTER (WHERE event_name NOT IN ('home', 'browse', 'product_view', 'add_to_cart',
                                                 'cart', 'checkout', 'purchase')) AS other_events
FROM ev e JOIN cal c ON c.date = CAST(make_timestamp(e.event_timestamp) AS DATE)
GROUP BY 1
"""

DATE_SERIES_SQL = """
WITH span AS (
  SELECT CAST(make_timestamp(min(event_timestamp)) AS DATE) AS lo,
         CAST(make_timestamp(max(event_timestamp)) AS DATE) AS hi
  FROM shop_events
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span
)
SELECT 'daily' AS series, d FROM days
UNION ALL SELECT 'weekly_sunday', d FROM days WHERE dayofweek(d) = 0
UNION ALL SELECT 'month_end', d FROM days WHERE d = last_day(d)
UNION ALL SELECT 'month_start', d FROM days WHERE day(d) = 1
UNION ALL SELECT 'business_day', d FROM days WHERE dayofweek(d) BETWEEN 1 AND 5
UNION ALL SELECT 'year_end', d FROM days WHERE month(d) = 12 AND day(d) = 31
"""

WEEKLY_DAY_REVENUE_SQL = f"""
WITH cal AS ({TRADING_CALENDAR_RULES_SQL}),
o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
d AS (SELECT c.year_and_week, c.year_and_week_sort, c.day_of_week, count(*) AS orders,
             coalesce(sum(o.purchase_revenue_in_usd), 0.0) AS revenue
      FROM o JOIN cal c ON c.date = CAST(make_timestamp(o.transaction_timestamp) AS DATE)
      GROUP BY c.date, 1, 2, 3)
SELECT year_and_week, year_and_week_sort,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 1), 0.0) AS sunday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 2), 0.0) AS monday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 3), 0.0) AS tuesday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 4), 0.0) AS wednesday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 5), 0.0) AS thursday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 6), 0.0) AS friday,
       coalesce(sum(revenue) FILTER (WHERE day_of_week = 7), 0.0) AS saturday,
       coalesce(sum(revenue), 0.0) AS week_total,
       sum(orders) AS orders
FROM d GROUP BY 1, 2
"""
