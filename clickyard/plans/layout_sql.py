"""DuckDB reference queries for :mod:`clickyard.plans.layout`."""

ID_BUCKETS = """
SELECT ((id % 20 + 20) % 20)::INTEGER AS bucket_no, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id, 1::BIGINT AS data_files
FROM id_records GROUP BY bucket_no
"""

ID_RANGES = """
SELECT range_no::INTEGER AS range_no, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       0::BIGINT AS out_of_order
FROM (SELECT id, 100 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER () AS range_no
      FROM id_records)
GROUP BY range_no
"""

CAPPED_EVENT_GROUPS = """
WITH sized AS (
    SELECT CASE WHEN event_type IN ('AddToCart', 'Purchase', 'PageView', 'RemoveFromCart')
                THEN event_type ELSE 'other' END AS event_group,
           count(*) AS row_count, (SELECT (count(*) + 99) // 100 FROM shop_events) AS cap
    FROM shop_events GROUP BY event_group
)
SELECT event_group, row_count, (row_count + cap - 1) // cap AS data_files,
       least(row_count, cap) AS largest_file_rows
FROM sized
"""

_FILES_CTE = """files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           NOT regexp_matches(file_path, '(^|/)[_.][^/]*$') AS is_data
    FROM file_listing
)"""

DATASET_COSTS = f"""
WITH {_FILES_CTE}
SELECT dataset, count(*) AS file_count, count(*) / 1e6 AS memory_gb,
       count(*) FILTER (is_data) AS data_files,
       count(DISTINCT folder) FILTER (is_data) AS data_folders,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       data_files - data_folders AS spare_files
FROM files GROUP BY dataset
"""

INCOMPLETE_WRITES = f"""
WITH {_FILES_CTE}, judged AS (
    SELECT *, string_split(file_path, '/') AS parts,
           list_contains(parts[:-2], '_temporary') AS left_over
    FROM files
)
SELECT dataset, bool_or(parts[-1] = '_SUCCESS' AND NOT left_over) AS marked_complete,
       count(*) FILTER (is_data AND NOT left_over) AS committed_files,
       count(*) FILTER (left_over) AS leftover_files,
       coalesce(sum(size_bytes) FILTER (left_over), 0)::BIGINT AS leftover_bytes,
       max(modified_at) FILTER (left_over) AS last_leftover_at
FROM judged GROUP BY dataset HAVING NOT marked_complete OR leftover_files > 0
"""

FOLDER_TOTALS = """
WITH beneath AS (
    SELECT *, unnest(range(1, len(parts))) AS depth
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM file_listing)
)
SELECT array_to_string(parts[:depth], '/') AS folder, count(*) AS file_count,
       count(*) FILTER (depth = len(parts) - 1) AS direct_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM beneath WHERE folder <> '' GROUP BY folder
"""

COMPACTION_GROUPS = f"""
WITH RECURSIVE {_FILES_CTE}, small AS MATERIALIZED (
    SELECT file_path, folder, size_bytes,
           row_number() OVER (PARTITION BY folder ORDER BY file_path) AS place
    FROM files WHERE is_data AND size_bytes >= 0 AND size_bytes < 134217728
), packed AS (
    SELECT *, size_bytes AS filled, 1::BIGINT AS group_no FROM small WHERE place = 1
    UNION ALL
    SELECT small.*,
           small.size_bytes + if(filled + small.size_bytes <= 134217728, filled, 0),
           group_no + if(filled + small.size_bytes <= 134217728, 0, 1)
    FROM packed JOIN small ON small.folder = packed.folder AND small.place = packed.place + 1
)
SELECT file_path, folder, group_no, count(*) OVER in_group AS group_files,
       (sum(size_bytes) OVER in_group)::BIGINT AS group_bytes
FROM packed WINDOW in_group AS (PARTITION BY folder, group_no)
"""
