"""DuckDB reference queries for :mod:`clickyard.plans.reuse`."""

RECORD_REPORTS = """
SELECT report, group_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       count(note) AS notes
FROM (SELECT 'all' AS report, 0::BIGINT AS group_id, * FROM id_records
      UNION ALL SELECT 'slice', slice_id, * FROM id_records
      UNION ALL SELECT 'bucket', (id % 20 + 20) % 20, * FROM id_records)
GROUP BY report, group_id
"""

RECORD_DIGESTS = f"""
SELECT id, left({"sha256(" * 32}concat(id, ':', note){")" * 32}, 8) AS digest FROM id_records
"""
