"""DuckDB reference queries for the jobs in :mod:`clickyard.plans.profiling` with exact results."""

FIRST_RECORDS = """
SELECT id, (row_number() OVER (ORDER BY id))::INTEGER AS row_no, slice_id, note
FROM id_records ORDER BY id LIMIT 20
"""

CUSTOMER_SAMPLE = """
SELECT event_id, ts, customer_id, event_type, product_id, price FROM shop_events
WHERE ('0x' || md5('7|' || customer_id)[:8])::BIGINT < 85899346
"""

FIELD_VIOLATIONS = """
WITH checks AS (
    SELECT DISTINCT event_id, unnest([
        {'field_name': 'ts',
         'passed': ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-31 23:59:59'},
        {'field_name': 'customer_id', 'passed': regexp_full_match(customer_id, 'CId[1-9][0-9]*')},
        {'field_name': 'event_type',
         'passed': event_type IN ('AddToCart', 'Purchase', 'PageView', 'RemoveFromCart')},
        {'field_name': 'product_id',
         'passed': regexp_full_match(product_id, 'PId([1-9][0-9]{0,3}|10000)')},
        {'field_name': 'price', 'passed': price >= 0 AND price < 100}
    ], recursive := true)
    FROM shop_events
)
SELECT event_id, field_name, if(passed IS NULL, 'missing', 'invalid') AS problem
FROM checks WHERE passed IS NOT TRUE
"""

LATENESS_BANDS = """
WITH events AS (SELECT DISTINCT event_id, ts, logged_at FROM shop_events), late AS (
    SELECT epoch_us(max(ts) OVER (ORDER BY logged_at, event_id)) - epoch_us(ts) AS micros
    FROM events WHERE ts <= logged_at
), banded AS (
    SELECT CASE WHEN micros = 0 THEN 'in_order' WHEN micros <= 60e6 THEN 'minute'
                WHEN micros <= 3600e6 THEN 'hour' WHEN micros <= 86400e6 THEN 'day'
                WHEN micros <= 7 * 86400e6 THEN 'week' ELSE 'longer' END AS band, micros
    FROM late
    UNION ALL SELECT 'no_time', NULL FROM events WHERE ts IS NULL
    UNION ALL SELECT 'ahead', NULL FROM events WHERE ts > logged_at
)
SELECT band, count(*) AS event_count, max(micros) AS max_lateness_micros FROM banded GROUP BY band
"""

HOT_KEYS = """
SELECT key_column, key_value, count(*) AS est_rows
FROM (UNPIVOT shop_events ON customer_id, product_id INTO NAME key_column VALUE key_value)
GROUP BY key_column, key_value HAVING 100 * count(*) >= (SELECT count(*) FROM shop_events)
"""

_CUSTOMER_ROWS_CTE = """customer_rows AS (
    SELECT CASE WHEN regexp_full_match(customer_id, 'CId[0-9]{1,18}')
                THEN customer_id[4:]::BIGINT END AS number, count(*) AS n
    FROM shop_events GROUP BY number
)"""

BUCKET_DISTRIBUTION = f"""
WITH {_CUSTOMER_ROWS_CTE}
SELECT (number % 20)::INTEGER AS bucket_no, sum(n)::BIGINT AS row_count,
       sum(n) / (SELECT count(*) FROM shop_events) AS row_share, count(number) AS customers,
       first(number ORDER BY n DESC, number) AS top_customer,
       max(n) FILTER (number IS NOT NULL) AS top_rows
FROM customer_rows GROUP BY bucket_no
"""

# Evaluate every modulus per customer and keep the smallest whose bucket needs no further split.
SPLIT_BUCKETS = f"""
WITH {_CUSTOMER_ROWS_CTE}, tried AS (
    SELECT *, 20::BIGINT << unnest(range(58)) AS m FROM customer_rows WHERE number IS NOT NULL
), settled AS (
    SELECT number, n, m FROM tried WINDOW bucket AS (PARTITION BY m, number % m)
    QUALIFY count(*) OVER bucket = 1 OR 100 * sum(n) OVER bucket <= (
        SELECT sum(n) FROM customer_rows WHERE number IS NOT NULL)
)
SELECT modulus, number % modulus AS remainder, sum(n)::BIGINT AS row_count, count(*) AS customers
FROM (SELECT number, n, min(m) AS modulus FROM settled GROUP BY number, n)
GROUP BY modulus, remainder
"""
