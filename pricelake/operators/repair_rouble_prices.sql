-- Observations without a true rouble price, converted at the newest rate up to their day (DuckDB).
WITH faulty AS (
    SELECT price_id, price, price_rub, upper(currency) AS code, CAST(timezone('UTC', collected_at) AS DATE) AS day
    FROM prices
    WHERE price_rub IS NULL OR (upper(currency) <> 'RUB' AND price <> 0 AND price_rub = price)
), priced AS (
    SELECT f.*, r.rate_date, round(CAST(f.price AS DOUBLE) / CAST(r.rate AS DOUBLE), 2) AS converted
    FROM faulty f LEFT JOIN currency_rates r
      ON f.code <> 'RUB' AND r.base_currency = 'RUB' AND r.target_currency = f.code AND r.rate > 0
     AND r.rate_date = (SELECT max(s.rate_date) FROM currency_rates s
                        WHERE s.base_currency = 'RUB' AND s.target_currency = f.code AND s.rate > 0 AND s.rate_date <= f.day)
)
SELECT price_id, price_rub AS price_rub_old,
       CASE WHEN code = 'RUB' THEN price WHEN abs(converted) < 1e10 THEN CAST(converted AS DECIMAL(12, 2)) END AS price_rub_new,
       CASE WHEN abs(converted) < 1e10 THEN rate_date END AS rate_date
FROM priced
