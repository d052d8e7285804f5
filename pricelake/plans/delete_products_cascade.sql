-- Row counts before and after deleting every product of the shop 'lavka' with its observations (DuckDB).
WITH gone AS (SELECT product_id FROM products WHERE source = 'lavka')
SELECT 'products' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM gone)) AS rows_deleted,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM gone)) AS rows_after
FROM products
UNION ALL
SELECT 'prices', count(*),
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM gone)),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM gone))
FROM prices
