-- Rouble value of every observation from the 2024-04-29 RUB-based stored rates (DuckDB).
-- printf('%.2f') rounds a double by its exact binary value, as the conversion does.
WITH rates AS (
    SELECT upper(target_currency) AS cur, max(CAST(rate AS DOUBLE)) AS rate FROM currency_rates
    WHERE rate_date = DATE '2024-04-29' AND base_currency = 'RUB' AND target_currency <> 'RUB'
    GROUP BY 1
    UNION ALL SELECT 'RUB', 1.0
), f AS (
    SELECT max(CASE WHEN cur = 'RUB' THEN rate END) AS rub, max(CASE WHEN cur = 'RUB' THEN rate END) AS base
    FROM rates
), obs AS (
    SELECT p.price_id, CAST(p.price AS DOUBLE) AS x, upper(p.currency) AS c, r.rate
    FROM prices p LEFT JOIN rates r ON upper(p.currency) = r.cur
)
SELECT price_id,
       CASE WHEN c = 'RUB' OR rate IS NULL OR f.base IS NULL THEN x
            ELSE CAST(printf('%.2f', (CASE WHEN rate = 0 THEN x ELSE x / rate END)
                                     * (coalesce(f.rub, 1.0) / f.base)) AS DOUBLE) END AS price_converted,
       NOT (c = 'RUB' OR rate IS NULL OR f.base IS NULL) AS fx_applied
FROM obs, f
