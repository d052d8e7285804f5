-- Accepted lines of the offline CSV feed as offers, repeats kept (DuckDB).
-- The class below is the Unicode whitespace that stripping removes.
WITH t AS (
    SELECT *,
           regexp_replace(external_id, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS id_s,
           regexp_replace(name, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name_s,
           regexp_replace(price, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s,
           lower(regexp_replace(availability, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS av
    FROM offer_csv_rows
)
SELECT external_id, name_s AS name, coalesce(category, '') AS category, coalesce(brand, '') AS brand,
       coalesce(source, 'offline_csv') AS source, CAST(price_s AS DOUBLE) AS price,
       coalesce(currency, 'RUB') AS currency,
       (av IS NULL OR av NOT IN ('false', 'f', 'no', 'n', '0')) AS availability,
       CAST(NULL AS VARCHAR) AS url
FROM t
WHERE id_s <> '' AND name_s <> '' AND regexp_full_match(price_s, '[+-]?[0-9]+(\.[0-9]+)?')
