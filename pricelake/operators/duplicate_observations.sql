-- Observations stored more than once, nulls equal to nulls (DuckDB).
SELECT product_id, collected_at, price, price_rub, currency, availability,
       CAST(count(*) AS BIGINT) AS copies, min(price_id) AS kept_price_id,
       list_sort(list(price_id))[2:] AS extra_price_ids
FROM prices
GROUP BY product_id, collected_at, price, price_rub, currency, availability
HAVING count(*) > 1
