-- Stored rows that break the warehouse rules, one row per row and rule (DuckDB).
SELECT 'products' AS table_name, r.rule, CAST(p.product_id AS VARCHAR) AS row_key
FROM products p, LATERAL (VALUES
    ('name_null', p.name IS NULL), ('source_null', p.source IS NULL),
    ('name_length', length(p.name) > 512), ('source_length', length(p.source) > 64),
    ('external_id_length', length(p.external_id) > 128), ('category_length', length(p.category) > 128),
    ('brand_length', length(p.brand) > 128)) AS r(rule, broken)
WHERE r.broken
UNION ALL
SELECT 'prices', r.rule, CAST(x.price_id AS VARCHAR)
FROM prices x, LATERAL (VALUES
    ('price_null', x.price IS NULL), ('currency_null', x.currency IS NULL),
    ('collected_at_null', x.collected_at IS NULL), ('availability_null', x.availability IS NULL),
    ('currency_length', length(x.currency) > 8)) AS r(rule, broken)
WHERE r.broken
UNION ALL
SELECT 'prices', 'orphan_product', CAST(price_id AS VARCHAR)
FROM prices WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'products', 'duplicate_product_id', CAST(product_id AS VARCHAR)
FROM products WHERE product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'products', 'duplicate_external_source', CAST(p.product_id AS VARCHAR)
FROM products p JOIN (SELECT external_id, source FROM products GROUP BY external_id, source HAVING count(*) > 1) d
  ON p.external_id IS NOT DISTINCT FROM d.external_id AND p.source IS NOT DISTINCT FROM d.source
