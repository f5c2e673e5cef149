"""DuckDB batch reference queries for the final results of :mod:`clickyard.plans.streams`."""

from clickyard.plans.feed_sql import WITH_PARSED_LINES
from clickyard.plans.messages_sql import WITH_CLASSIFIED_MESSAGES

LINES_BY_RUN = f"""{WITH_PARSED_LINES}
SELECT line_id, reason IS NULL AS accepted, if(accepted, customer_id, NULL) AS customer_id, price,
       if(received_at < '2024-01-16', 1, 2) AS run_no
FROM parsed
"""

HOURLY_HEALTH = f"""{WITH_PARSED_LINES}
SELECT date_trunc('hour', received_at) AS arrival_hour,
       count(*) FILTER (reason IS NULL) AS good_lines,
       count(*) FILTER (reason = 'bad_price') AS bad_price,
       count(*) FILTER (reason = 'field_count') AS bad_field_count
FROM parsed GROUP BY arrival_hour
"""

CUSTOMER_TOTALS = """
SELECT customer_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'PageView') AS page_views,
       count(*) FILTER (event_type = 'AddToCart') AS cart_adds,
       count(*) FILTER (event_type = 'RemoveFromCart') AS cart_removes,
       count(*) FILTER (event_type = 'Purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'Purchase' AND price >= 0 AND price < 100), 0)
           AS spend,
       max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM shop_events WHERE customer_id IS NOT NULL) GROUP BY customer_id
"""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', ts) AS event_hour, event_type, count(*) AS row_count,
       coalesce(sum(price) FILTER (price >= 0 AND price < 100), 0) AS price_sum
FROM shop_events WHERE ts IS NOT NULL GROUP BY event_hour, event_type
"""

OPEN_CARTS = """
SELECT customer_id, product_id, event_id, ts AS added_at, price FROM shop_events
WHERE event_type IN ('AddToCart', 'RemoveFromCart', 'Purchase')
      AND ts IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY event_type = 'AddToCart' AND row_number() OVER (
    PARTITION BY customer_id, product_id ORDER BY ts DESC, event_id DESC) = 1
"""

DAILY_OVERFLOWS = f"""{WITH_CLASSIFIED_MESSAGES}
SELECT producer, received_at::DATE AS arrival_day, count(*) AS messages,
       count(*) FILTER (is_integer AND outcome <> 'fits') AS overflows,
       min(received_at) FILTER (is_integer AND outcome <> 'fits') AS first_overflow_at
FROM classified GROUP BY producer, arrival_day
"""
