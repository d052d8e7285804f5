-- Errors of the linear forecast and of the last price, per day ahead (DuckDB).
WITH points AS (
    SELECT product_id, history_date AS d, CAST(avg_price AS DOUBLE) AS y, date_diff('day', DATE '2024-01-01', history_date) AS x
    FROM {daily_price_rollup} WHERE avg_price IS NOT NULL
), lines AS (
    SELECT o.product_id, o.x, o.y, regr_slope(p.y, p.x) AS slope, regr_intercept(p.y, p.x) AS start
    FROM points o JOIN points p ON p.product_id = o.product_id AND p.x <= o.x
    GROUP BY o.product_id, o.x, o.y HAVING count(*) >= 3
), tried AS (
    SELECT a.x - l.x AS ahead, abs(l.start + l.slope * a.x - a.y) AS miss, abs(a.y) AS size, abs(l.y - a.y) AS naive
    FROM lines l JOIN points a ON a.product_id = l.product_id AND a.x BETWEEN l.x + 1 AND l.x + 7
)
SELECT CAST(ahead AS INTEGER) AS days_ahead, count(*) AS predictions, avg(miss) AS mae,
       avg(100 * miss / nullif(size, 0)) AS mape, avg(naive) AS naive_mae
FROM tried GROUP BY ahead
