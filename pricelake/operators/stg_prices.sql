-- Cleaned observation view (DuckDB).
SELECT price_id, product_id, price, coalesce(price_rub, price) AS price_rub, upper(currency) AS currency,
       collected_at, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date, availability
FROM prices
