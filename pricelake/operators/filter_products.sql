-- Products of the default filter choice: smartphones at polka (DuckDB).
SELECT product_id, external_id, name, category, brand, source, created_at, updated_at
FROM products WHERE source = 'polka' AND category = 'Смартфоны'
