-- Observations to take out of the table, each with the first reason that applies (DuckDB).
WITH copies AS (
    SELECT DISTINCT unnest(extra_price_ids) AS price_id FROM {duplicate_observations}
), medians AS (
    SELECT product_id, quantile_cont(CAST(price_rub AS DOUBLE), 0.5) AS middle
    FROM prices WHERE price_rub > 0 AND price_id NOT IN (SELECT price_id FROM copies WHERE price_id IS NOT NULL)
    GROUP BY product_id
), judged AS (
    SELECT p.price_id, p.product_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM products d WHERE d.product_id = p.product_id) THEN 'orphan'
        WHEN EXISTS (SELECT 1 FROM copies c WHERE c.price_id = p.price_id) THEN 'copy'
        WHEN p.price_rub <= 0 OR p.price_rub > 10 * m.middle OR p.price_rub * 10 < m.middle THEN 'misread' END AS reason
    FROM prices p LEFT JOIN medians m ON m.product_id = p.product_id
)
SELECT price_id, product_id, reason FROM judged WHERE reason IS NOT NULL
