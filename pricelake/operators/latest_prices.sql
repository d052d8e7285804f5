-- Newest observation of every catalogue product (DuckDB).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC) AS rn
    FROM prices
)
SELECT r.product_id, d.name, d.category, d.brand, d.source, r.price, r.price_rub, r.currency,
       r.collected_at, r.availability
FROM ranked r JOIN products d USING (product_id) WHERE rn = 1
