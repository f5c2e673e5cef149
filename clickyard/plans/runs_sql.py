"""DuckDB reference queries for :mod:`clickyard.plans.runs`."""

ENGINE_LATENCIES = """
WITH best AS (
    SELECT line_id, engine, min(
        (processing_duration * 1000 + (epoch_us(started_at) - epoch_us(received_at))) / 1000) AS ms
    FROM sink_log JOIN stream_runs USING (run_id) JOIN feed_lines USING (line_id)
    WHERE isfinite(processing_duration) GROUP BY line_id, engine
), contested AS (
    SELECT own.engine, own.ms, bool_and(own.ms < rival.ms) AS won
    FROM best AS own JOIN best AS rival
         ON own.line_id = rival.line_id AND own.engine <> rival.engine
    GROUP BY own.line_id, own.engine, own.ms
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY engine ORDER BY ms) AS place,
           count(*) OVER (PARTITION BY engine) AS n
    FROM contested
)
SELECT engine, count(*) AS line_count, count(*) FILTER (won) AS wins, avg(ms) AS mean_ms,
       min(ms) FILTER (place = (50 * n + 99) // 100) AS p50_ms,
       min(ms) FILTER (place = (99 * n + 99) // 100) AS p99_ms, max(ms) AS max_ms
FROM ranked GROUP BY engine
"""

MINUTE_THROUGHPUT = """
SELECT *, (sum(row_count) OVER in_run)::BIGINT AS rows_so_far,
       minute_no - coalesce(lag(minute_no) OVER in_run + 1, 0) AS idle_minutes
FROM (SELECT run_id, floor(processing_duration / 60000)::BIGINT AS minute_no,
             count(*) AS row_count, count(DISTINCT line_id) AS line_count
      FROM sink_log WHERE isfinite(processing_duration) AND processing_duration >= 0
      GROUP BY run_id, minute_no)
WINDOW in_run AS (PARTITION BY run_id ORDER BY minute_no)
"""

RUN_DELIVERIES = """
WITH due AS (
    SELECT run_id, line_id, true AS is_due FROM stream_runs JOIN feed_lines
    ON received_at >= started_at AND received_at < coalesce(stopped_at, 'infinity')
), logged AS (
    SELECT run_id, line_id, count(*) AS times FROM sink_log GROUP BY run_id, line_id
), matched AS (
    SELECT * FROM due FULL JOIN logged USING (run_id, line_id)
)
SELECT run_id, engine, count(is_due) AS due_lines,
       count(times) FILTER (is_due) AS delivered_lines,
       count(is_due) FILTER (times IS NULL) AS missed_lines,
       count(times) FILTER (is_due IS NULL) AS outside_lines,
       coalesce(sum(times - 1), 0)::BIGINT AS repeated_rows
FROM stream_runs LEFT JOIN matched USING (run_id) GROUP BY run_id, engine
"""
