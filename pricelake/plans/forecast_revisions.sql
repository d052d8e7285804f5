-- Forecast of each product with observations after the median one, by the lines before and after them (DuckDB).
WITH cut AS (SELECT quantile_disc(price_id, 0.5) AS id FROM prices),
obs AS (
    SELECT product_id, CAST(timezone('UTC', collected_at) AS DATE) AS d, CAST(price_rub * 100 AS HUGEINT) AS cents, price_id > cut.id AS is_new
    FROM prices, cut
), days AS (
    SELECT product_id, d, false AS refreshed, sum(cents) AS c, count(cents) AS n FROM obs WHERE NOT is_new GROUP BY product_id, d
    UNION ALL SELECT product_id, d, true, sum(cents), count(cents) FROM obs GROUP BY product_id, d
), points AS (
    SELECT product_id, refreshed, d, CAST(d - DATE '2024-01-01' AS DOUBLE) AS x, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS y
    FROM days WHERE n > 0
), lines AS (
    SELECT product_id, refreshed, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(d) AS last_day
    FROM points GROUP BY product_id, refreshed HAVING count(*) >= 3
)
SELECT r.product_id, CAST(r.last_day + 7 AS DATE) AS forecast_date,
       s.a + s.b * CAST(r.last_day + 7 - DATE '2024-01-01' AS DOUBLE) AS old_prediction,
       r.a + r.b * CAST(r.last_day + 7 - DATE '2024-01-01' AS DOUBLE) AS new_prediction
FROM lines r LEFT JOIN lines s ON s.product_id = r.product_id AND NOT s.refreshed
WHERE r.refreshed AND r.product_id IN (SELECT product_id FROM obs WHERE is_new)
