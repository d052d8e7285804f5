-- Daily rouble statistics per cleaned (category, source) (DuckDB).
WITH obs AS (
    SELECT CAST(timezone('UTC', p.collected_at) AS DATE) AS collected_date,
           lower(trim(d.category, ' ')) AS category, lower(trim(d.source, ' ')) AS source,
           coalesce(p.price_rub, p.price) AS v
    FROM prices p JOIN products d USING (product_id)
), agg AS (
    SELECT collected_date, category, source, sum(CAST(v * 100 AS HUGEINT)) AS c, count(*) AS n,
           min(v) AS lo, max(v) AS hi
    FROM obs GROUP BY collected_date, category, source
)
SELECT collected_date, category, source,
       CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(20, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS avg_price_rub,
       lo AS min_price_rub, hi AS max_price_rub, CAST(n AS BIGINT) AS observations
FROM agg
