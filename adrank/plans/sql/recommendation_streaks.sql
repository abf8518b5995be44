-- Runs of consecutive dates a product stayed in the most-viewed list.
WITH d AS (SELECT DISTINCT adv_id AS advertiser_id, product_id, CAST(substr(fecha_recom, 1, 10) AS DATE) AS rec_date FROM top_20),
i AS (SELECT *, rec_date - CAST(row_number() OVER (PARTITION BY advertiser_id, product_id ORDER BY rec_date) AS INTEGER) AS island FROM d)
SELECT advertiser_id, product_id, min(rec_date) AS start_date, max(rec_date) AS end_date,
       CAST(max(rec_date) - min(rec_date) + 1 AS INTEGER) AS days
FROM i GROUP BY advertiser_id, product_id, island
