-- Per shop and UTC day: runs, observations, products, out-of-stock and missing-rouble shares (DuckDB).
SELECT d.source, CAST(timezone('UTC', p.collected_at) AS DATE) AS collected_date,
       count(DISTINCT p.collected_at) AS runs, count(*) AS observations,
       count(DISTINCT p.product_id) AS products,
       round(count(*) FILTER (WHERE NOT p.availability) / count(*), 4) AS out_of_stock_share,
       round(count(*) FILTER (WHERE p.price_rub IS NULL) / count(*), 4) AS missing_rouble_share
FROM prices p JOIN products d USING (product_id)
GROUP BY 1, 2
