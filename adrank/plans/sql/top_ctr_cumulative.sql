-- Best clicks per impression over all days through 2025-11-14 (infinite without impressions).
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
aec AS (SELECT * FROM ae WHERE day IS NOT NULL AND product_id IS NOT NULL AND type IN ('impression', 'click') AND advertiser_id IN (SELECT advertiser_id FROM allow)),
c AS (SELECT advertiser_id, product_id,
             count(*) FILTER (WHERE type = 'impression') AS impressions,
             count(*) FILTER (WHERE type = 'click') AS clicks
      FROM aec WHERE day <= DATE '2025-11-14' GROUP BY ALL)
SELECT advertiser_id, product_id, clicks, impressions, ctr,
       CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank,
       DATE '2025-11-14' AS rec_date
FROM (SELECT *, CASE WHEN impressions = 0 THEN CAST('inf' AS DOUBLE) ELSE CAST(clicks AS DOUBLE) / impressions END AS ctr FROM c WHERE clicks > 0)
QUALIFY rank <= 20
