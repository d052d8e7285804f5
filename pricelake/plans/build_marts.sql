-- Objects published by the mart build with the rows each holds (DuckDB).
SELECT 'stg_prices' AS name, 'view' AS kind, count(*) AS rows FROM prices
UNION ALL SELECT 'stg_products', 'view', count(*) FROM products
UNION ALL SELECT 'mart_daily_category_prices', 'table', count(*) FROM (
    SELECT DISTINCT CAST(timezone('UTC', p.collected_at) AS DATE), lower(trim(d.category, ' ')), lower(trim(d.source, ' '))
    FROM prices p JOIN products d USING (product_id))
UNION ALL SELECT 'mart_price_trends', 'table', count(*) FROM (
    SELECT DISTINCT product_id, CAST(timezone('UTC', collected_at) AS DATE) FROM prices)
