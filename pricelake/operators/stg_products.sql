-- Cleaned product view: ordinary spaces trimmed, labels lower-cased (DuckDB).
SELECT product_id, external_id, trim(name, ' ') AS name, lower(trim(category, ' ')) AS category,
       lower(trim(brand, ' ')) AS brand, lower(trim(source, ' ')) AS source, created_at, updated_at
FROM products
