-- Rouble value of every observation through the newest EUR-based rate response (DuckDB).
WITH ok AS (
    SELECT response_id, fetched_at, upper(coalesce(body ->> 'base', requested_base)) AS base, body
    FROM rate_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
), kv AS (
    SELECT response_id, fetched_at, base, upper(k) AS cur,
           CAST(json_extract(body, '$.rates."' || k || '"') AS DOUBLE) AS rate
    FROM ok, unnest(json_keys(body, '$.rates')) AS t(k)
), parsed AS (
    SELECT response_id, fetched_at, base, cur, rate FROM kv WHERE rate IS NOT NULL AND cur <> base
    UNION ALL SELECT response_id, fetched_at, base, base, 1.0 FROM ok
), newest AS (
    SELECT response_id FROM ok WHERE base = 'EUR' ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), rates AS (
    SELECT cur, max(rate) AS rate FROM parsed WHERE response_id = (SELECT response_id FROM newest) GROUP BY cur
), f AS (
    SELECT max(CASE WHEN cur = 'RUB' THEN rate END) AS rub, max(CASE WHEN cur = 'EUR' THEN rate END) AS base
    FROM rates
), obs AS (
    SELECT p.price_id, CAST(p.price AS DOUBLE) AS x, upper(p.currency) AS c, r.rate
    FROM prices p LEFT JOIN rates r ON upper(p.currency) = r.cur
)
SELECT price_id,
       CASE WHEN applies THEN CAST(printf('%.2f', x / rate * coalesce(f.rub, f.base)) AS DOUBLE) ELSE x END
           AS price_converted,
       applies AS fx_applied
FROM (SELECT obs.*, (c <> 'RUB' AND rate IS NOT NULL AND f.base IS NOT NULL AND c <> 'EUR' AND rate <> 0)
             AS applies FROM obs, f) obs, f
