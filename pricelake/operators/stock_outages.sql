-- Periods without stock, from each product's distinct collection times (DuckDB).
WITH reading AS (
    SELECT product_id, collected_at, bool_or(availability) AS in_stock, arg_max_null(price_rub, price_id) AS price
    FROM prices GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at)
              - row_number() OVER (PARTITION BY product_id, in_stock ORDER BY collected_at) AS island,
           lag(price) OVER (PARTITION BY product_id ORDER BY collected_at) AS price_before,
           lead(price) OVER (PARTITION BY product_id ORDER BY collected_at) AS price_after,
           lead(collected_at) OVER (PARTITION BY product_id ORDER BY collected_at) AS next_at
    FROM reading
)
SELECT product_id, min(collected_at) AS outage_start, arg_max_null(next_at, collected_at) AS back_at, count(*) AS readings,
       arg_min_null(price_before, collected_at) AS price_before, arg_max_null(price_after, collected_at) AS price_after
FROM placed WHERE NOT in_stock GROUP BY product_id, island
