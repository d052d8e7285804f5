-- Seven-day least-squares forecast of each product's daily average price (DuckDB).
WITH obs AS (
    SELECT product_id, CAST(timezone('UTC', collected_at) AS DATE) AS d,
           CAST(price_rub * 100 AS HUGEINT) AS cents, price_rub
    FROM prices
), days AS (
    SELECT product_id, d, sum(cents) AS c, count(price_rub) AS n FROM obs GROUP BY product_id, d
), pts AS (
    SELECT product_id, d,
           CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS y
    FROM days WHERE n > 0
), t AS (
    SELECT product_id, y, CAST(d - min(d) OVER (PARTITION BY product_id) AS DOUBLE) AS x FROM pts
), fit AS (
    SELECT product_id, count(*) AS k, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS last_t
    FROM t GROUP BY product_id HAVING count(*) >= 3
)
SELECT product_id, CAST(last_t + s AS INTEGER) AS t, a + b * (last_t + s) AS predicted_price
FROM fit, range(1, 8) AS r(s)
