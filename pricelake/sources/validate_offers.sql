-- Raw records against the warehouse rules, one row per broken rule (DuckDB).
WITH recs AS (
    SELECT r.rec.external_id, r.rec.name, r.rec.category, r.rec.brand, r.rec.source, r.rec.price,
           coalesce(r.rec.currency, 'RUB') AS currency, r.raw_file AS _raw_file,
           CAST(r.pos - 1 AS INTEGER) AS _pos
    FROM (SELECT raw_file, unnest(records) AS rec, generate_subscripts(records, 1) AS pos
          FROM offer_snapshots) r
)
SELECT _raw_file, _pos, v.rule, external_id, source
FROM recs, LATERAL (VALUES
    ('name_null', name IS NULL), ('source_null', source IS NULL), ('price_null', price IS NULL),
    ('name_length', length(name) > 512), ('source_length', length(source) > 64),
    ('external_id_length', length(external_id) > 128), ('category_length', length(category) > 128),
    ('brand_length', length(brand) > 128), ('currency_length', length(currency) > 8),
    ('price_range', abs(price) >= 9999999999.995)) AS v(rule, broken)
WHERE v.broken
