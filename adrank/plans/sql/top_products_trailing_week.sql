-- Most viewed over 2025-11-08 to 2025-11-14, stamped 2025-11-15.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
pvc AS (SELECT * FROM pv WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow)),
c AS (SELECT advertiser_id, product_id, count(*) AS views FROM pvc
      WHERE day BETWEEN DATE '2025-11-08' AND DATE '2025-11-14' GROUP BY ALL)
SELECT advertiser_id, product_id, views,
       CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       DATE '2025-11-15' AS rec_date
FROM c
QUALIFY rank <= 20
