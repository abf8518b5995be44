-- Share of 2025-11-14 views captured by each active advertiser's top 20.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
pvc AS (SELECT * FROM pv WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow)),
c AS (SELECT advertiser_id, product_id, count(*) AS views FROM pvc WHERE day = DATE '2025-11-14' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS rn FROM c)
SELECT advertiser_id, sum(views) AS total_views, CAST(sum(views) FILTER (WHERE rn <= 20) AS BIGINT) AS top_views,
       CAST(sum(views) FILTER (WHERE rn <= 20) AS DOUBLE) / sum(views) AS share
FROM r GROUP BY 1
