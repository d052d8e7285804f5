-- Every product whose latest move reached 15 percent either way (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
)
SELECT product_id, name, brand, category, source, price_latest, price_prev, price_delta, change_pct,
       CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM changes WHERE abs(change_pct) >= 15
