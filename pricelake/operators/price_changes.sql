-- Change between each product's two newest observations (DuckDB), if both have a rouble price.
-- Percentages are rounded half away from zero, in whole hundredths.
WITH newest AS (
    SELECT product_id, price_rub AS price_latest, lead(price_rub) OVER by_age AS price_prev
    FROM prices
    WINDOW by_age AS (PARTITION BY product_id ORDER BY collected_at DESC, price_id DESC)
    QUALIFY row_number() OVER by_age = 1
), moved AS (
    SELECT *, CAST(100 * price_prev AS HUGEINT) AS base, CAST(100 * (price_latest - price_prev) AS HUGEINT) AS moved_by
    FROM newest WHERE price_latest IS NOT NULL AND price_prev IS NOT NULL
)
SELECT product_id, name, brand, category, source, price_latest, price_prev,
       CAST(price_latest - price_prev AS DECIMAL(13, 2)) AS price_delta,
       CASE WHEN base <> 0 THEN CAST(
           sign(moved_by) * sign(base) * ((20000 * abs(moved_by) + abs(base)) // (2 * abs(base))) AS DECIMAL(20, 0))
           * 0.01 END::DECIMAL(20, 2) AS change_pct
FROM moved JOIN products USING (product_id)
