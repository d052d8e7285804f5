-- Ten largest percentage falls between the two newest observations (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
)
SELECT product_id, name, brand, category, source, price_latest, price_prev, price_delta, change_pct
FROM changes ORDER BY change_pct ASC NULLS LAST, source, external_id LIMIT 10
