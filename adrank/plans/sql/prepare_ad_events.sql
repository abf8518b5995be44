-- Ad events of 2025-11-14 by active advertisers, every row and type kept.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events)
SELECT advertiser_id, product_id, type, day AS date FROM ae
WHERE day = DATE '2025-11-14' AND advertiser_id IN (SELECT advertiser_id FROM allow)
