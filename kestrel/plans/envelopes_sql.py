"""Expected-result SQL (DuckDB dialect) for envelope decoding, used to test it."""

DECODE_ENVELOPES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_envelopes),
t AS (SELECT topic, "partition", "offset", timestamp, try(decode(value)) AS s FROM m WHERE value IS NOT NULL),
v AS (SELECT * FROM t
      WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
        AND json_type(s, '$.user_id') = 'VARCHAR' AND json_type(s, '$.event_name') = 'VARCHAR'
        AND json_type(s, '$.event_timestamp') IN ('BIGINT', 'UBIGINT'))
SELECT topic, "partition" AS partition, "offset" AS offset, make_timestamp(timestamp * 1000) AS arrival_ts,
       json_extract_string(s, '$.user_id') AS user_id, json_extract_string(s, '$.event_name') AS event_name,
       make_timestamp(CAST(json_extract(s, '$.event_timestamp') AS BIGINT)) AS event_ts,
       json_extract_string(s, '$.device') AS device, json_extract_string(s, '$.traffic_source') AS traffic_source,
       json_extract_string(s, '$.geo.city') AS city, json_extract_string(s, '$.geo.state') AS state,
       CAST(json_extract(s, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) AS revenue,
       CAST(coalesce(json_array_length(s, '$.items'), 0) AS INTEGER) AS item_count
FROM v
"""
