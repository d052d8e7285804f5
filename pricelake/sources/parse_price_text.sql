-- Distinct CSV price labels and the number all their digits form (DuckDB).
SELECT DISTINCT price AS price_text,
       coalesce(CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS DOUBLE), 0.0) AS price_value
FROM offer_csv_rows WHERE price IS NOT NULL
