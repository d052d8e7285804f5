-- Outbox after two runs: each alert once, keyed by product and newest observation time (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
), newest AS (
    SELECT product_id, collected_at AS latest_collected_at FROM (
        SELECT product_id, collected_at, row_number() OVER (PARTITION BY product_id
               ORDER BY collected_at DESC, price_id DESC) AS rn FROM prices) WHERE rn = 1
)
SELECT c.product_id, n.latest_collected_at, c.change_pct,
       'Цена ' || CASE WHEN c.change_pct > 0 THEN 'выросла' ELSE 'упала' END || ' на '
       || printf('%.1f', CAST(abs(c.change_pct) AS DOUBLE)) || '%' || chr(10)
       || coalesce(c.name, 'None') || ' (' || coalesce(c.source, 'None') || ')' || chr(10)
       || 'Было: ' || regexp_replace(CAST(c.price_prev AS VARCHAR), '(\.\d)0$', '\1') || ' ₽ → Сейчас: '
       || regexp_replace(CAST(c.price_latest AS VARCHAR), '(\.\d)0$', '\1') || ' ₽' AS message
FROM changes c JOIN newest n USING (product_id) WHERE abs(c.change_pct) >= 15
