-- Lists of 2025-10-01 to 2025-11-29 whose order changes when rows landing after the cutoff are added.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
pvc AS (SELECT * FROM pv WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow)),
aec AS (SELECT * FROM ae WHERE day IS NOT NULL AND product_id IS NOT NULL AND type IN ('impression', 'click') AND advertiser_id IN (SELECT advertiser_id FROM allow)),
vf AS (SELECT day, advertiser_id, product_id, count(*) AS views FROM pvc WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' GROUP BY ALL),
vc AS (SELECT day, advertiser_id, product_id, count(*) AS views FROM pvc WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' AND epoch_us(logged_at) < ((day - DATE '1970-01-01') + 1) * 86400000000 + 3600000000 GROUP BY ALL),
af AS (SELECT day, advertiser_id, product_id,
       count(*) FILTER (WHERE type = 'impression') AS impressions,
       count(*) FILTER (WHERE type = 'click') AS clicks
FROM aec WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' GROUP BY ALL),
ac AS (SELECT day, advertiser_id, product_id,
       count(*) FILTER (WHERE type = 'impression') AS impressions,
       count(*) FILTER (WHERE type = 'click') AS clicks
FROM aec WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' AND epoch_us(logged_at) < ((day - DATE '1970-01-01') + 1) * 86400000000 + 3600000000 GROUP BY ALL),
rf AS (SELECT 'top_20' AS model, * FROM (SELECT advertiser_id, product_id, views,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM vf
QUALIFY rank <= 20)
       UNION ALL SELECT 'top_20_ctr', advertiser_id, product_id, NULL, rank, rec_date FROM (SELECT advertiser_id, product_id, clicks, impressions, ctr,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM (SELECT *, CAST(clicks AS DOUBLE) / (clicks + impressions) AS ctr FROM af WHERE clicks > 0)
QUALIFY rank <= 20)),
rc AS (SELECT 'top_20' AS model, * FROM (SELECT advertiser_id, product_id, views,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM vc
QUALIFY rank <= 20)
       UNION ALL SELECT 'top_20_ctr', advertiser_id, product_id, NULL, rank, rec_date FROM (SELECT advertiser_id, product_id, clicks, impressions, ctr,
       CAST(row_number() OVER (PARTITION BY day, advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank,
       day + 1 AS rec_date
FROM (SELECT *, CAST(clicks AS DOUBLE) / (clicks + impressions) AS ctr FROM ac WHERE clicks > 0)
QUALIFY rank <= 20)),
lf AS (SELECT model, advertiser_id, rec_date, list(product_id ORDER BY rank) AS products FROM rf GROUP BY ALL),
lc AS (SELECT model, advertiser_id, rec_date, list(product_id ORDER BY rank) AS products FROM rc GROUP BY ALL)
SELECT coalesce(lc.model, lf.model) AS model, coalesce(lc.advertiser_id, lf.advertiser_id) AS advertiser_id,
       coalesce(lc.rec_date, lf.rec_date) AS rec_date,
       coalesce(lc.products, CAST([] AS VARCHAR[])) AS cutoff_products,
       coalesce(lf.products, CAST([] AS VARCHAR[])) AS full_products
FROM lc FULL JOIN lf ON lc.model = lf.model AND lc.advertiser_id = lf.advertiser_id AND lc.rec_date = lf.rec_date
WHERE coalesce(lc.products, CAST([] AS VARCHAR[])) <> coalesce(lf.products, CAST([] AS VARCHAR[]))
