-- Distinct stored values of source, brand and category (DuckDB).
SELECT DISTINCT 'source' AS facet, source AS value FROM products WHERE source IS NOT NULL
UNION
SELECT DISTINCT 'brand', brand FROM products WHERE brand IS NOT NULL
UNION
SELECT DISTINCT 'category', category FROM products WHERE category IS NOT NULL
ORDER BY facet, value
