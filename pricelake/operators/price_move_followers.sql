-- Sharp moves of linked items' day prices, and the shops that moved likewise within 14 days (DuckDB).
WITH day_price AS (
    SELECT product_id, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day,
           (2 * sum(CAST(100 * price_rub AS HUGEINT)) + count(*)) // (2 * count(*)) AS cents
    FROM prices WHERE price_rub > 0 GROUP BY ALL
), step AS (
    SELECT *, CAST(lag(cents) OVER (PARTITION BY product_id ORDER BY day) AS HUGEINT) AS old FROM day_price
), move AS (
    SELECT product_id, day, item_id, source,
           sign(cents - old) * ((20000 * abs(CAST(cents AS HUGEINT) - old) + old) // (2 * old)) AS hundredths
    FROM step JOIN products USING (product_id) JOIN item_links USING (product_id)
    WHERE old IS NOT NULL
), sharp AS (SELECT * FROM move WHERE abs(hundredths) >= 1500)
SELECT a.product_id, a.day AS move_date, a.item_id, CAST(a.hundredths AS DECIMAL(20, 0)) * 0.01 AS change_pct,
       count(DISTINCT b.source) AS followers, first(b.source ORDER BY b.day, b.source) AS first_follower,
       CAST(min(b.day) - a.day AS INTEGER) AS days_to_follow
FROM sharp a LEFT JOIN sharp b ON a.item_id = b.item_id AND a.source <> b.source AND sign(a.hundredths) = sign(b.hundredths)
    AND b.day - a.day BETWEEN 1 AND 14
GROUP BY a.product_id, a.day, a.item_id, a.hundredths
