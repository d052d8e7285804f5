-- Daily history of every catalogue product in date order (DuckDB).
WITH obs AS (
    SELECT product_id, CAST(timezone('UTC', collected_at) AS DATE) AS history_date,
           price_rub, CAST(price_rub * 100 AS HUGEINT) AS cents
    FROM prices
), agg AS (
    SELECT product_id, history_date, min(price_rub) AS min_price, max(price_rub) AS max_price,
           sum(cents) AS c, count(price_rub) AS n
    FROM obs GROUP BY product_id, history_date
)
SELECT a.history_date, d.name, d.source, d.brand, d.category,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(20, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS avg_price,
       a.min_price, a.max_price
FROM agg a JOIN products d USING (product_id)
ORDER BY a.history_date
