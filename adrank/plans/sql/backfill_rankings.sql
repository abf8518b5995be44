-- Both models for every day from 2025-10-01 to 2025-11-29.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
pvc AS (SELECT * FROM pv WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow)),
aec AS (SELECT * FROM ae WHERE day IS NOT NULL AND product_id IS NOT NULL AND type IN ('impression', 'click') AND advertiser_id IN (SELECT advertiser_id FROM allow)),
vcount AS (SELECT day, advertiser_id, product_id, count(*) AS views FROM pvc WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' GROUP BY ALL),
acount AS (SELECT day, advertiser_id, product_id,
       count(*) FILTER (WHERE type = 'impression') AS impressions,
       count(*) FILTER (WHERE type = 'click') AS clicks
FROM aec WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' GROUP BY ALL),
vr AS (SELECT advertiser_id, product_id, views,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM vcount
QUALIFY rank <= 20),
cr AS (SELECT advertiser_id, product_id, clicks, impressions, ctr,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM (SELECT *, CAST(clicks AS DOUBLE) / (clicks + impressions) AS ctr FROM acount WHERE clicks > 0)
QUALIFY rank <= 20)
SELECT 'top_20' AS model, advertiser_id, product_id, rank, views, CAST(NULL AS BIGINT) AS clicks,
       CAST(NULL AS BIGINT) AS impressions, CAST(NULL AS DOUBLE) AS ctr, rec_date FROM vr
UNION ALL
SELECT 'top_20_ctr', advertiser_id, product_id, rank, NULL, clicks, impressions, ctr, rec_date FROM cr
