-- Records of each landed file by what the stored observations say of them (DuckDB).
WITH rec AS (
    SELECT raw_file, TRY_CAST(collected_at AS TIMESTAMPTZ) AS file_time, unnest(records) AS r FROM offer_snapshots
), judged AS (
    SELECT raw_file, CASE
        WHEN r.name IS NULL OR r.source IS NULL OR r.price IS NULL OR file_time IS NULL OR abs(r.price) >= 9999999999.995 THEN 'unusable'
        WHEN NOT EXISTS (FROM prices JOIN products p USING (product_id)
            WHERE collected_at = file_time AND p.source = r.source AND p.external_id IS NOT DISTINCT FROM r.external_id) THEN 'missing'
        WHEN EXISTS (FROM prices o JOIN products p USING (product_id)
            WHERE collected_at = file_time AND p.source = r.source AND p.external_id IS NOT DISTINCT FROM r.external_id
              AND abs(CAST(o.price AS DOUBLE) - r.price) < 0.005) THEN 'stored'
        ELSE 'differing' END AS fate
    FROM rec
), counted AS (
    SELECT raw_file, count(*) FILTER (fate = 'stored') AS stored, count(*) FILTER (fate = 'differing') AS differing,
           count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'unusable') AS unusable
    FROM judged GROUP BY raw_file
)
SELECT raw_file, source, coalesce(len(records), 0) AS records, coalesce(stored, 0), coalesce(differing, 0),
       coalesce(missing, 0), coalesce(unusable, 0), records_count - coalesce(len(records), 0) AS count_gap
FROM offer_snapshots LEFT JOIN counted USING (raw_file)
