-- Traffic of advertisers missing from the allow-list.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
v AS (SELECT advertiser_id, count(*) AS views FROM product_views WHERE advertiser_id IS NOT NULL GROUP BY 1),
a AS (SELECT advertiser_id, count(*) AS ad_events FROM ad_events WHERE advertiser_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.advertiser_id, a.advertiser_id) AS advertiser_id, coalesce(views, 0) AS views, coalesce(ad_events, 0) AS ad_events
FROM v FULL JOIN a ON v.advertiser_id = a.advertiser_id
WHERE coalesce(v.advertiser_id, a.advertiser_id) NOT IN (SELECT advertiser_id FROM allow)
