-- An emptied table: no rows.
SELECT 'top_20' AS model, adv_id AS advertiser_id, product_id, CAST(cantidad AS BIGINT) AS views, CAST(substr(fecha_recom, 1, 10) AS DATE) AS rec_date FROM top_20 WHERE FALSE
