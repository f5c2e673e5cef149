"""DuckDB reference queries for :mod:`clickyard.plans.numbering`, using plain window functions."""

ROW_NUMBERS = "SELECT id, row_number() OVER (ORDER BY id) AS row_no FROM id_records"

SLICE_ROW_NUMBERS = """
SELECT id, slice_id, row_number() OVER (PARTITION BY slice_id ORDER BY id) AS slice_row_no,
       row_number() OVER (ORDER BY slice_start, id) AS row_no
FROM (SELECT *, min(id) OVER (PARTITION BY slice_id) AS slice_start FROM id_records)
"""

SLICE_GROUPS = """
WITH slices AS (
    SELECT slice_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
    FROM id_records GROUP BY slice_id
), reached AS (
    SELECT *, max(max_id) OVER (
        ORDER BY min_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM slices
), grouped AS (
    SELECT *, count(*) FILTER (min_id > reach) OVER (ORDER BY min_id) AS group_no FROM reached
)
SELECT slice_id, row_count, min_id, max_id,
       arg_min(slice_id, min_id) OVER (PARTITION BY group_no) AS group_slice_id,
       count(*) OVER (PARTITION BY group_no) AS group_slices
FROM grouped
"""

ID_GAPS = """
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, place AS rows_before
FROM (SELECT id, lead(id) OVER by_id AS next_id, row_number() OVER by_id AS place
      FROM id_records WINDOW by_id AS (ORDER BY id))
WHERE next_id - 1 > id
"""

TIME_SEQUENCE = """
SELECT *, row_number() OVER (PARTITION BY ts::DATE ORDER BY row_no) AS day_row_no
FROM (SELECT row_number() OVER (ORDER BY ts NULLS FIRST, event_id) AS row_no, event_id, ts
      FROM shop_events)
"""

CUSTOMER_SEQUENCES = """
SELECT event_id, customer_id, row_number() OVER history AS seq_no,
       lag(event_type) OVER history AS previous_type,
       epoch_us(ts) - epoch_us(lag(ts) OVER history) AS gap_micros
FROM (SELECT DISTINCT * FROM shop_events WHERE customer_id IS NOT NULL AND ts IS NOT NULL)
WINDOW history AS (PARTITION BY customer_id ORDER BY ts, event_id)
"""

RUNNING_REVENUE = """
SELECT event_id, ts, price, row_number() OVER in_time AS purchase_no,
       sum(price) OVER in_time AS running_total
FROM (SELECT DISTINCT * FROM shop_events
      WHERE event_type = 'Purchase' AND ts IS NOT NULL AND price >= 0 AND price < 100)
WINDOW in_time AS (ORDER BY ts, event_id)
"""

PRICE_PERCENTILES = """
WITH ranked AS (
    SELECT price, row_number() OVER (ORDER BY price) AS price_rank,
           count(*) OVER (ORDER BY price) AS rows_at_or_below
    FROM (SELECT DISTINCT event_id, price FROM shop_events WHERE isfinite(price))
), wanted AS (
    SELECT percent_no, (percent_no * (SELECT count(*) FROM ranked) + 99) // 100 AS price_rank
    FROM range(1, 101) AS percents(percent_no)
)
SELECT percent_no::INTEGER AS percent_no, price_rank, price, rows_at_or_below
FROM wanted JOIN ranked USING (price_rank)
"""

LOAD_ROW_NUMBERS = """
SELECT event_id, load_no, row_number() OVER (ORDER BY load_no, ts NULLS FIRST, event_id) AS row_no
FROM (SELECT DISTINCT event_id, ts,
             CASE WHEN logged_at < '2024-01-11' THEN 1
                  WHEN logged_at < '2024-01-21' THEN 2 ELSE 3 END AS load_no
      FROM shop_events)
"""
