-- The linked product of another shop with the most similar name, per product without a link (DuckDB).
-- ``names`` holds product_id and name_normalized.
WITH links AS (
    SELECT product_id, min(item_id) AS item_id FROM item_links GROUP BY product_id
), worded AS (
    SELECT DISTINCT p.product_id, p.source, lower(trim(p.category, ' ')) AS category, l.item_id,
           list_distinct(list_filter(string_split(n.name_normalized, ' '), lambda w: w <> '')) AS words
    FROM products p JOIN names n USING (product_id) LEFT JOIN links l USING (product_id)
), pairs AS (
    SELECT a.product_id, b.item_id, b.product_id AS matched_product_id,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS both_sizes
    FROM worded a JOIN worded b ON a.category = b.category AND a.source <> b.source
    WHERE a.item_id IS NULL AND b.item_id IS NOT NULL
), scored AS (
    SELECT product_id, item_id, matched_product_id, shared / (both_sizes - shared) AS similarity FROM pairs WHERE shared > 0
)
SELECT * FROM scored WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, matched_product_id) = 1
