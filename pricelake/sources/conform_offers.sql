-- Raw records in the offer shape with record defaults (DuckDB).
SELECT r.rec.external_id, r.rec.name, r.rec.category, r.rec.brand, r.rec.source, r.rec.price,
       coalesce(r.rec.currency, 'RUB') AS currency, coalesce(r.rec.availability, true) AS availability,
       r.rec.url, r.raw_file AS _raw_file, CAST(r.pos - 1 AS INTEGER) AS _pos
FROM (SELECT raw_file, unnest(records) AS rec, generate_subscripts(records, 1) AS pos
      FROM offer_snapshots) r
