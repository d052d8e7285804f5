-- Category figures that are new or changed by the observations after the median one (DuckDB).
WITH cut AS (SELECT quantile_disc(price_id, 0.5) AS id FROM prices),
obs AS (
    SELECT CAST(timezone('UTC', p.collected_at) AS DATE) AS d, lower(trim(i.category, ' ')) AS category, lower(trim(i.source, ' ')) AS source,
           CAST(coalesce(p.price_rub, p.price) * 100 AS HUGEINT) AS cents, p.price_id > cut.id AS is_new
    FROM prices p JOIN products i USING (product_id), cut
), mart AS (
    SELECT d, category, source, count(*) AS n, count(*) FILTER (NOT is_new) AS n0,
           sum(cents) AS c, sum(cents) FILTER (NOT is_new) AS c0,
           min(cents) AS lo, min(cents) FILTER (NOT is_new) AS lo0, max(cents) AS hi, max(cents) FILTER (NOT is_new) AS hi0
    FROM obs GROUP BY d, category, source
), figures AS (
    SELECT *, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(20, 2)) / 100 AS mean,
           CASE WHEN n0 > 0 THEN CAST(sign(c0) * ((2 * abs(c0) + n0) // (2 * n0)) AS DECIMAL(20, 2)) / 100 END AS mean0
    FROM mart
)
SELECT d AS collected_date, category, source, CASE WHEN n0 = 0 THEN 'added' ELSE 'restated' END AS change,
       CAST(mean0 AS DECIMAL(12, 2)) AS old_avg_price_rub, CAST(mean AS DECIMAL(12, 2)) AS new_avg_price_rub,
       CASE WHEN n0 > 0 THEN n0 END AS old_observations, n AS new_observations
FROM figures WHERE n <> n0 OR mean IS DISTINCT FROM mean0 OR lo <> lo0 OR hi <> hi0
