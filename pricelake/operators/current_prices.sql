-- Current price of every catalogue product, newest first (DuckDB).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC) AS rn
    FROM prices
)
SELECT r.product_id, d.name, d.brand, d.category, d.source, r.price_rub, r.availability, r.collected_at
FROM ranked r JOIN products d USING (product_id) WHERE rn = 1
ORDER BY r.collected_at DESC
