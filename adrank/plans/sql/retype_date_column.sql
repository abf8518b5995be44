-- Stored rows with the date rewritten as YYYY-MM-DD.
SELECT 'top_20' AS model, adv_id, product_id, substr(fecha_recom, 1, 10) AS fecha_recom FROM top_20
UNION ALL
SELECT 'top_20_ctr', adv_id, product_id, substr(fecha_recom, 1, 10) FROM top_20_ctr
