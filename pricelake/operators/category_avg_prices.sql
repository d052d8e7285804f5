-- 30-day average rouble price and distinct products per stored (category, source) (DuckDB).
WITH recent AS (
    SELECT p.product_id, p.price_rub, CAST(p.price_rub * 100 AS HUGEINT) AS cents, d.category, d.source
    FROM prices p JOIN products d USING (product_id)
    WHERE p.collected_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
), agg AS (
    SELECT category, source, sum(cents) AS c, count(price_rub) AS n, count(DISTINCT product_id) AS k
    FROM recent GROUP BY category, source
)
SELECT category, source,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(20, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS avg_price_rub,
       CAST(k AS BIGINT) AS products_count
FROM agg
ORDER BY avg_price_rub DESC NULLS FIRST
