-- Notification text of every product whose latest move reached 15 percent (DuckDB).
WITH changes AS (
    SELECT c.*, p.external_id FROM {price_changes} c JOIN products p USING (product_id)
), alerts AS (
    SELECT * FROM changes WHERE abs(change_pct) >= 15
)
SELECT product_id,
       'Цена ' || CASE WHEN change_pct > 0 THEN 'выросла' ELSE 'упала' END || ' на '
       || printf('%.1f', CAST(abs(change_pct) AS DOUBLE)) || '%' || chr(10)
       || coalesce(name, 'None') || ' (' || coalesce(source, 'None') || ')' || chr(10)
       || 'Было: ' || regexp_replace(CAST(price_prev AS VARCHAR), '(\.\d)0$', '\1') || ' ₽ → Сейчас: '
       || regexp_replace(CAST(price_latest AS VARCHAR), '(\.\d)0$', '\1') || ' ₽' AS message
FROM alerts
