-- One row per offer record of every landed file, with file, collection time and position (DuckDB).
SELECT r.rec.external_id, r.rec.name, r.rec.category, r.rec.brand, r.rec.source, r.rec.price,
       r.rec.currency, r.rec.availability, r.rec.url, r.raw_file AS _raw_file,
       r.collected_at AS _collected_at, CAST(r.pos - 1 AS INTEGER) AS _pos
FROM (SELECT raw_file, collected_at, unnest(records) AS rec, generate_subscripts(records, 1) AS pos
      FROM offer_snapshots) r
