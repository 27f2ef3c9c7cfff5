"""Expected-result SQL (DuckDB dialect) for the clickstream event, user and catalog jobs."""

_EV = "(SELECT DISTINCT * FROM shop_events)"
_TS = "make_timestamp(event_timestamp)"

LOAD_EVENT_HISTORY_SQL = f"""
SELECT user_id, event_name, device, traffic_source, geo.city AS city, geo.state AS state,
       make_timestamp(event_timestamp) AS event_ts, make_timestamp(event_previous_timestamp) AS previous_ts,
       make_timestamp(user_first_touch_timestamp) AS first_touch_ts,
       ecommerce.purchase_revenue_in_usd AS revenue, CAST(len(items) AS INTEGER) AS item_count,
       CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS quantity
FROM {_EV}
"""

COMPACT_EVENT_FILES_SQL = "SELECT * FROM shop_events"

WEEKLY_HOUR_PROFILE_SQL = f"""
SELECT CAST(dayofweek({_TS}) + 1 AS INTEGER) AS day_of_week, CAST(hour({_TS}) AS INTEGER) AS hour,
       dayname({_TS}) AS day_name, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
       count(*) FILTER (WHERE event_name = 'purchase') / count(*) AS share
FROM {_EV} GROUP BY 1, 2, 3
"""

EVENT_NAME_SHARES_SQL = f"""
WITH c AS (SELECT event_name, count(*) AS events FROM {_EV} GROUP BY 1)
SELECT event_name, events, events / sum(events) OVER () AS share,
       CAST(row_number() OVER (ORDER BY events DESC, event_name) AS INTEGER) AS ordinal
FROM c
"""

USER_FIRST_LAST_VALUES_SQL = f"""
SELECT user_id,
  arg_min(device, (event_timestamp, device)) FILTER (WHERE device IS NOT NULL) AS first_device,
  arg_max(device, (event_timestamp, device)) FILTER (WHERE device IS NOT NULL) AS last_device,
  arg_min(traffic_source, (event_timestamp, traffic_source)) FILTER (WHERE traffic_source IS NOT NULL) AS first_source,
  arg_max(traffic_source, (event_timestamp, traffic_source)) FILTER (WHERE traffic_source IS NOT NULL) AS last_source,
  count(*) AS events
FROM {_EV} GROUP BY user_id
"""

TOP_ITEMS_PER_STATE_SQL = f"""
WITH l AS (SELECT geo.state AS state, unnest(items) AS it FROM {_EV} WHERE event_name = 'purchase'),
q AS (SELECT state, it.item_id AS item_id, sum(it.quantity) AS quantity FROM l
      WHERE state IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY quantity DESC, item_id) AS INTEGER) AS rank FROM q)
SELECT state, item_id, CAST(quantity AS BIGINT) AS quantity, rank FROM r WHERE rank <= 3
"""

EVENT_REPEAT_REPORT_SQL = """
SELECT user_id, event_timestamp, event_name, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM shop_events GROUP BY ALL)
GROUP BY user_id, event_timestamp, event_name HAVING sum(n) > 1
"""

DAILY_FUNNEL_COUNTS_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE event_name = 'product_view') AS views,
  count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts,
  count(*) FILTER (WHERE event_name = 'checkout') AS checkouts,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  CASE WHEN count(*) FILTER (WHERE event_name = 'product_view') > 0
       THEN count(*) FILTER (WHERE event_name = 'purchase') / count(*) FILTER (WHERE event_name = 'product_view')
  END AS rate
FROM {_EV} GROUP BY 1
"""

EVENT_PAGE_SQL = """
WITH o AS (
  SELECT row_number() OVER (ORDER BY event_timestamp, user_id, event_name, device NULLS LAST,
                                     traffic_source NULLS LAST, event_previous_timestamp NULLS LAST) AS position,
         user_id, event_name, event_timestamp, device, traffic_source
  FROM shop_events
)
SELECT * FROM o WHERE position BETWEEN 1001 AND 1500
"""

DELETE_BOT_EVENTS_SQL = """
SELECT user_id, event_name, event_timestamp, device FROM shop_events WHERE user_id = 'u00000000000007'
"""

STATE_SPLIT_SINK_SQL = f"""
SELECT geo.state AS state, user_id, make_timestamp(event_timestamp) AS event_ts,
       ecommerce.purchase_revenue_in_usd AS revenue
FROM {_EV} WHERE event_name = 'purchase'
"""

_USERS = "SELECT user_id, user_first_touch_timestamp, email, updated FROM"

UPSERT_USERS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({_USERS} user_profiles UNION ALL {_USERS} user_updates)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated DESC, email IS NULL, email DESC) AS rn,
             min(user_first_touch_timestamp) OVER (PARTITION BY user_id) AS ft FROM c)
SELECT user_id, ft AS user_first_touch_timestamp, email, updated FROM r WHERE rn = 1
"""

NORMALIZE_USER_EMAILS_SQL = """
SELECT user_id, user_first_touch_timestamp, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
       TIMESTAMP '2026-02-01 00:00:00' AS updated
FROM user_profiles WHERE email <> lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))
"""

ASSIGN_USER_KEYS_SQL = """
WITH n AS (SELECT user_id, min(updated) AS first_seen FROM user_updates
           WHERE user_id NOT IN (SELECT user_id FROM user_profiles) GROUP BY 1)
SELECT user_id, (SELECT count(*) FROM user_profiles) + row_number() OVER (ORDER BY first_seen, user_id) AS user_key,
       first_seen
FROM n
"""

USER_SOURCE_UNION_SQL = """
SELECT user_id, email, updated, user_first_touch_timestamp, 'profiles' AS source, CAST(NULL AS VARCHAR) AS batch_note
FROM user_profiles
UNION ALL
SELECT user_id, email, updated, user_first_touch_timestamp, 'updates', CAST(NULL AS VARCHAR) FROM user_updates
"""

_HALVES = {"h1": "h1", "h2": "NOT h1"}
_PRICES = {"coupon": "coupon", "full": "NOT coupon"}
_SPEND_CELLS = ", ".join(
    f"{function}(v) FILTER (WHERE {_HALVES[half]} AND {_PRICES[price]}) AS {name}_{half}_{price}"
    for name, function in [("mean", "avg"), ("count", "count"), ("min", "min"), ("max", "max")]
    for half in _HALVES for price in _PRICES)

SPEND_PIVOT_TABLE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM shop_events WHERE event_name = 'purchase'),
i AS (SELECT geo.state AS state, month(make_timestamp(event_timestamp)) <= 6 AS h1, unnest(items) AS it FROM e),
v AS (SELECT state, it.item_id AS item_id, h1, it.coupon IS NOT NULL AS coupon, it.item_revenue_in_usd AS v FROM i)
SELECT state, item_id, {_SPEND_CELLS} FROM v WHERE v IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_events),
b AS (SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w > 1800000000, true) AS begins
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, CAST(sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS BIGINT) AS session_no FROM b)
SELECT user_id, session_no, make_timestamp(min(event_timestamp)) AS started_at, make_timestamp(max(event_timestamp)) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM s GROUP BY ALL
"""

CHANNEL_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_events),
p AS (SELECT row_number() OVER () AS id, * FROM e WHERE event_name = 'purchase'),
t AS (SELECT user_id, event_timestamp AS at, min(traffic_source) AS source FROM e WHERE traffic_source IS NOT NULL GROUP BY ALL),
c AS (SELECT p.id, any_value(p.ecommerce.purchase_revenue_in_usd) AS revenue,
             arg_min(t.source, t.at) AS first, arg_max(t.source, t.at) AS last
      FROM p LEFT JOIN t ON t.user_id = p.user_id AND t.at < p.event_timestamp GROUP BY p.id)
SELECT model, CASE model WHEN 'first' THEN first ELSE last END AS traffic_source, count(*) AS purchases,
       coalesce(sum(revenue), 0.0) AS revenue
FROM c, (VALUES ('first'), ('last')) m(model) GROUP BY ALL
"""

USER_VERSION_HISTORY_SQL = """
WITH a AS (SELECT user_id, updated, email FROM user_profiles UNION ALL SELECT user_id, updated, email FROM user_updates),
s AS (SELECT user_id, updated, max(email) AS email FROM a GROUP BY ALL),
b AS (SELECT *, lag(email) OVER w AS was, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY user_id ORDER BY updated))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version_no, email, updated AS valid_from,
       lead(updated) OVER w AS valid_to, lead(updated) OVER w IS NULL AS is_current
FROM b WHERE n = 1 OR email IS DISTINCT FROM was WINDOW w AS (PARTITION BY user_id ORDER BY updated)
"""
