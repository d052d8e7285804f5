-- The scheduled check: crossings among the 50 leading rises, with their notification text (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
), top50 AS (
    SELECT * FROM changes ORDER BY change_pct DESC NULLS LAST, source, external_id LIMIT 50
)
SELECT product_id, change_pct,
       'Цена ' || CASE WHEN change_pct > 0 THEN 'выросла' ELSE 'упала' END || ' на '
       || printf('%.1f', CAST(abs(change_pct) AS DOUBLE)) || '%' || chr(10)
       || coalesce(name, 'None') || ' (' || coalesce(source, 'None') || ')' || chr(10)
       || 'Было: ' || regexp_replace(CAST(price_prev AS VARCHAR), '(\.\d)0$', '\1') || ' ₽ → Сейчас: '
       || regexp_replace(CAST(price_latest AS VARCHAR), '(\.\d)0$', '\1') || ' ₽' AS message
FROM top50 WHERE abs(change_pct) >= 15
