-- What each stored rate response yields: its base and the number of other currencies (DuckDB).
WITH ok AS (
    SELECT response_id, upper(coalesce(body ->> 'base', requested_base)) AS base, body
    FROM rate_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
), kv AS (
    SELECT response_id, base, upper(k) AS currency,
           CAST(json_extract(body, '$.rates."' || k || '"') AS DOUBLE) AS rate
    FROM ok, unnest(json_keys(body, '$.rates')) AS t(k)
), counts AS (
    SELECT ok.response_id, ok.base,
           (SELECT count(DISTINCT currency) FROM kv WHERE kv.response_id = ok.response_id
                AND kv.rate IS NOT NULL AND kv.currency <> ok.base) AS n
    FROM ok
)
SELECT r.response_id, c.base, CAST(coalesce(c.n, 0) AS BIGINT) AS rates_count,
       CAST(timezone('UTC', r.fetched_at) AS DATE) AS rate_date
FROM rate_responses r LEFT JOIN counts c USING (response_id)
