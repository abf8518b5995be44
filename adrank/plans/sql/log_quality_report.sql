-- Defect counts per log.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events)
SELECT 'product_views' AS log, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS no_day,
       count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser, count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       CAST(0 AS BIGINT) AS unknown_type,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_views)) AS repeated,
       count(*) FILTER (WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT advertiser_id FROM allow)) AS inactive
FROM pv
UNION ALL
SELECT 'ad_events', count(*), count(*) FILTER (WHERE day IS NULL), count(*) FILTER (WHERE advertiser_id IS NULL),
       count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE type IS NULL OR type NOT IN ('impression', 'click')),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_events)),
       count(*) FILTER (WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT advertiser_id FROM allow))
FROM ae
