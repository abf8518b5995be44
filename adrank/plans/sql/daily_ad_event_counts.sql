-- Impressions and clicks per day, active advertiser and product.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
aec AS (SELECT * FROM ae WHERE day IS NOT NULL AND product_id IS NOT NULL AND type IN ('impression', 'click') AND advertiser_id IN (SELECT advertiser_id FROM allow))
SELECT day, advertiser_id, product_id, impressions, clicks FROM (SELECT day, advertiser_id, product_id,
       count(*) FILTER (WHERE type = 'impression') AS impressions,
       count(*) FILTER (WHERE type = 'click') AS clicks
FROM aec WHERE TRUE GROUP BY ALL)
