-- Newest raw record per (external_id, source), nulls as key values (DuckDB).
WITH recs AS (
    SELECT r.rec.external_id, r.rec.name, r.rec.category, r.rec.brand, r.rec.source, r.rec.price,
           coalesce(r.rec.currency, 'RUB') AS currency, coalesce(r.rec.availability, true) AS availability,
           r.rec.url, r.raw_file AS _raw_file, r.collected_at AS _collected_at,
           CAST(r.pos - 1 AS INTEGER) AS _pos
    FROM (SELECT raw_file, collected_at, unnest(records) AS rec, generate_subscripts(records, 1) AS pos
          FROM offer_snapshots) r
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY external_id, source
        ORDER BY TRY_CAST(_collected_at AS TIMESTAMPTZ) DESC NULLS LAST, _raw_file DESC, _pos DESC) AS rn
    FROM recs
)
SELECT external_id, name, category, brand, source, price, currency, availability, url,
       _raw_file, _collected_at, _pos
FROM ranked WHERE rn = 1
