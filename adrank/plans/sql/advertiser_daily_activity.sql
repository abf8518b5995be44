-- Daily traffic of every advertiser, flagged active or not.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
v AS (SELECT day, advertiser_id, count(*) AS views, count(DISTINCT product_id) AS products_viewed FROM pv
      WHERE day IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY ALL),
a AS (SELECT day, advertiser_id, count(*) FILTER (WHERE type = 'impression') AS impressions,
             count(*) FILTER (WHERE type = 'click') AS clicks
      FROM ae WHERE day IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(v.day, a.day) AS day, coalesce(v.advertiser_id, a.advertiser_id) AS advertiser_id,
       coalesce(views, 0) AS views, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(products_viewed, 0) AS products_viewed,
       coalesce(v.advertiser_id, a.advertiser_id) IN (SELECT advertiser_id FROM allow) AS active
FROM v FULL JOIN a ON v.day = a.day AND v.advertiser_id = a.advertiser_id
