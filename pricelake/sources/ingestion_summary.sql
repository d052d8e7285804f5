-- Per collector source: files, records, failed files, first and last arrival (DuckDB).
SELECT source, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(coalesce(len(records), 0)) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE status = 'error' OR coalesce(len(records), 0) = 0) AS BIGINT) AS error_files,
       min(landed_at) AS first_ingested_at, max(landed_at) AS last_ingested_at
FROM offer_snapshots GROUP BY source
