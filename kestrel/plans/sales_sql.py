"""Expected-result SQL (DuckDB dialect) for the sales fact table, used to test it."""

from kestrel.plans.calendar_sql import TRADING_CALENDAR_RULES_SQL
from kestrel.plans.orders_sql import FLATTEN_PURCHASE_LINES_SQL, NORM_EMAIL

SALES_FACT_TABLE_SQL = f"""
WITH l AS ({FLATTEN_PURCHASE_LINES_SQL}), cal AS ({TRADING_CALENDAR_RULES_SQL}),
u AS (SELECT {NORM_EMAIL} AS e, min(user_id) AS user_id FROM user_profiles WHERE email IS NOT NULL GROUP BY 1)
SELECT order_id, line_no, item_id, item_name, quantity, item_revenue_in_usd, u.user_id,
       CAST(transaction_ts AS DATE) AS order_date, year_and_week, year_and_month, year_and_season
FROM l LEFT JOIN u ON u.e = l.email LEFT JOIN cal ON cal.date = CAST(transaction_ts AS DATE)
"""
