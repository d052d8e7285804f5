-- Threshold crossings among the fifty leading rises (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
), top50 AS (
    SELECT * FROM changes ORDER BY change_pct DESC NULLS LAST, source, external_id LIMIT 50
)
SELECT product_id, name, brand, category, source, price_latest, price_prev, price_delta, change_pct,
       CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM top50 WHERE abs(change_pct) >= 15
