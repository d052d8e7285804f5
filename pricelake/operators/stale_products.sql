-- Catalogue products not observed in the 3 days before 2024-05-30 (DuckDB).
WITH newest AS (SELECT product_id, max(collected_at) AS last_collected_at FROM prices GROUP BY product_id)
SELECT d.product_id, d.external_id, d.name, d.source, n.last_collected_at,
       round((epoch_us(TIMESTAMPTZ '2024-05-30 00:00:00+00') - epoch_us(n.last_collected_at)) / 86400000000.0, 3)
           AS age_days
FROM products d LEFT JOIN newest n USING (product_id)
WHERE n.last_collected_at IS NULL OR n.last_collected_at < TIMESTAMPTZ '2024-05-27 00:00:00+00'
