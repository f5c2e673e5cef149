"""DuckDB SQL reference queries for :mod:`clickyard.plans.feed`."""

# Parses each feed line into fields, with a rejection reason if it is invalid. A price must match
# Java's grammar for doubles, in decimal or hexadecimal.
WITH_PARSED_LINES = r"""
WITH unwrapped AS (
    SELECT *, rtrim(regexp_replace(regexp_replace(line, '^\(', ''), '\)$', ''), ',') AS body
    FROM feed_lines
), cut AS (
    SELECT *, CASE WHEN body <> '' THEN string_split(body, ',') ELSE [] END AS fields,
           regexp_replace(fields[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text,
           regexp_extract(price_text, '(?i)^([+-]?)0x([0-9a-f]+)\.?([0-9a-f]*)p([+-]?\d+)[df]?$',
                          ['sign', 'whole', 'part', 'power']) AS hex
    FROM unwrapped
), parsed AS (
    SELECT *, len(fields)::INTEGER AS field_count,
           fields[1] AS raw_ts, fields[2] AS customer_id, fields[3] AS event_type,
           fields[4] AS product_id,
           CASE WHEN raw_ts NOT LIKE '0000%' AND regexp_full_match(
                    raw_ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
                THEN try_cast(raw_ts[:26] AS TIMESTAMP) END AS ts,
           CASE WHEN len(fields) <> 5 THEN NULL
                WHEN regexp_full_match(
                    price_text, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
                THEN rtrim(price_text, 'dDfF')::DOUBLE
                WHEN hex.power <> ''
                THEN try_cast('0x' || hex.whole || hex.part AS UBIGINT) * if(hex.sign = '-', -1, 1)
                     * 2 ** (try_cast(hex.power AS INTEGER) - 4 * len(hex.part)) END AS price,
           CASE WHEN len(fields) <> 5 THEN 'field_count'
                WHEN price IS NULL THEN 'bad_price' END AS reason
    FROM cut
)"""

VALID_EVENTS = f"""{WITH_PARSED_LINES}
SELECT line_id, raw_ts, ts, customer_id, event_type, product_id, price
FROM parsed WHERE reason IS NULL
"""

INVALID_LINES = f"""{WITH_PARSED_LINES}
SELECT line_id, connection_id, line, field_count, reason FROM parsed WHERE reason IS NOT NULL
"""

# Reapplies the feed's parsing rules to the records extracted from invalid lines.
REPAIRED_EVENTS = rf"""
WITH found AS (
    SELECT line_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT line_id, regexp_extract_all(line, '\([^()]*\)') AS records FROM ({INVALID_LINES}))
), mended AS (
    SELECT *, len(string_split(record, ',')) = 6
              AND regexp_matches(record, ',-?\d+,\d+(E-?\d+)?\)$') AS has_comma,
           if(has_comma, regexp_replace(record, ',([^,]*)$', '.\1'), record) AS line
    FROM found
)
SELECT line_id, record_no::INTEGER AS record_no,
       if(has_comma, 'decimal_comma', 'framing') AS repair,
       ts, customer_id, event_type, product_id, price
FROM ({WITH_PARSED_LINES.replace("feed_lines", "mended")} FROM parsed)
WHERE reason IS NULL AND ts IS NOT NULL
"""

RESEND_SPANS = f"""{WITH_PARSED_LINES}, resent AS (
    SELECT count(*) - 1 AS resends, epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span
    FROM parsed WHERE reason IS NULL GROUP BY line HAVING count(*) > 1
)
SELECT CASE WHEN span <= 60e6 THEN 'minute' WHEN span <= 3600e6 THEN 'hour'
            WHEN span <= 86400e6 THEN 'day' WHEN span <= 7 * 86400e6 THEN 'week'
            ELSE 'longer' END AS band,
       count(*) AS resent_lines, sum(resends)::BIGINT AS resends, max(span) AS max_span_micros
FROM resent GROUP BY band
"""

CONNECTION_PROGRESS = f"""{WITH_PARSED_LINES}, counted AS (
    SELECT *, count(reason) OVER (PARTITION BY connection_id ORDER BY received_at, line_id) AS bad
    FROM parsed
)
SELECT connection_id, count(*) AS line_count, count(*) FILTER (bad = 0) AS accepted_lines,
       min(line_id) FILTER (bad = 1 AND reason IS NOT NULL) AS first_bad_line_id,
       min(reason) FILTER (bad = 1) AS reason
FROM counted GROUP BY connection_id
"""

EVENT_DAYS = f"""{WITH_PARSED_LINES}
SELECT ts::DATE AS event_day, count(*) AS row_count,
       count(*) FILTER (event_type = 'Purchase') AS purchases,
       min(ts) AS first_ts, max(ts) AS last_ts, 1::BIGINT AS data_files
FROM parsed WHERE reason IS NULL GROUP BY event_day
"""

ROUND_TRIP_OUTCOMES = r"""
SELECT DISTINCT event_id,
       CASE WHEN regexp_matches(texts, '[\r\n]') THEN 'unsendable'
            WHEN contains(texts, ',') THEN 'field_count'
            WHEN price IS NULL THEN 'bad_price'
            WHEN (customer_id || event_type || product_id) IS NULL OR microsecond(ts) % 1000 <> 0
                THEN 'changed'
            ELSE 'intact' END AS outcome
FROM (SELECT *, concat(customer_id, event_type, product_id) AS texts FROM shop_events)
"""

# DuckDB prints the same shortest digits as the feed, but its scientific notation thresholds differ.
PUBLISHED_LINES = r"""
WITH spelled AS (
    SELECT *,
           trim(replace(split_part(abs(price)::VARCHAR, 'e', 1), '.', ''), '0') AS digits,
           try_cast(split_part(printf('%.17e', price), 'e', 2) AS INTEGER) AS exact_exponent,
           coalesce(try_cast(split_part(price::VARCHAR, 'e', 2) AS INTEGER), exact_exponent) AS e,
           CASE WHEN isnan(price) THEN 'NaN'
                WHEN isinf(price) THEN if(price > 0, 'Infinity', '-Infinity')
                WHEN price = 0 OR (abs(price) >= 0.001 AND abs(price) < 1e7) THEN price::VARCHAR
                ELSE if(price < 0, '-', '') || digits[1] || '.'
                     || if(len(digits) > 1, digits[2:], '0') || 'E' || e END AS price_text,
           regexp_replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS time_text
    FROM shop_events
    WHERE NOT regexp_matches(concat(customer_id, event_type, product_id), '[\r\n]')
)
SELECT event_id,
       '(' || concat_ws(',', coalesce(time_text, 'null'), coalesce(customer_id, 'null'),
                        coalesce(event_type, 'null'), coalesce(product_id, 'null'),
                        coalesce(price_text, 'null')) || ')' AS line
FROM spelled
"""
