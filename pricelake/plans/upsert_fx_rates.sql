-- Stored rates after upserting every parsed response, newest response per key winning (DuckDB).
WITH ok AS (
    SELECT response_id, fetched_at, upper(coalesce(body ->> 'base', requested_base)) AS base, body
    FROM rate_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
), kv AS (
    SELECT response_id, fetched_at, base, upper(k) AS currency,
           CAST(json_extract(body, '$.rates."' || k || '"') AS DOUBLE) AS rate
    FROM ok, unnest(json_keys(body, '$.rates')) AS t(k)
), incoming AS (
    SELECT base AS base_currency, currency AS target_currency, CAST(rate AS DECIMAL(18, 8)) AS rate,
           CAST(timezone('UTC', fetched_at) AS DATE) AS rate_date,
           row_number() OVER (PARTITION BY base, currency, CAST(timezone('UTC', fetched_at) AS DATE)
                              ORDER BY fetched_at DESC, response_id DESC, rate DESC) AS rn
    FROM kv WHERE rate IS NOT NULL AND currency <> base
)
SELECT base_currency, target_currency, rate, rate_date FROM currency_rates c
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.rn = 1 AND i.base_currency = c.base_currency
                  AND i.target_currency = c.target_currency AND i.rate_date = c.rate_date)
UNION ALL
SELECT base_currency, target_currency, rate, rate_date FROM incoming WHERE rn = 1
