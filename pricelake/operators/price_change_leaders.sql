-- Ten biggest signed percentage rises between the two newest observations (DuckDB).
SELECT c.* FROM {price_changes} c JOIN products p USING (product_id)
ORDER BY c.change_pct DESC NULLS LAST, c.source, p.external_id
LIMIT 10
