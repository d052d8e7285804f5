-- Cheapest shop and price spread of every item that at least two shops price (DuckDB).
WITH current AS (
    SELECT product_id, price_rub FROM prices
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC NULLS LAST, price_id DESC) = 1
), shop AS (
    SELECT item_id, source, min(price_rub) AS price
    FROM item_links JOIN products USING (product_id) JOIN current USING (product_id)
    WHERE price_rub > 0 AND source IS NOT NULL GROUP BY ALL
), item AS (
    SELECT item_id, count(*) AS shops, first(source ORDER BY price, source) AS cheapest_source,
           min(price) AS low, max(price) AS high
    FROM shop GROUP BY item_id HAVING count(*) >= 2
)
SELECT item_id, shops, cheapest_source, low, high, CAST(high - low AS DECIMAL(12, 2)) AS spread_rub,
       CAST((20000 * CAST(100 * (high - low) AS HUGEINT) + CAST(100 * low AS HUGEINT)) // (2 * CAST(100 * low AS HUGEINT)) AS DECIMAL(20, 0))
       * 0.01 AS spread_pct
FROM item
