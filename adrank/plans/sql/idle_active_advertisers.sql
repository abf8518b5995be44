-- Allow-listed advertisers without any log row.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)
SELECT advertiser_id FROM allow
WHERE advertiser_id NOT IN (SELECT advertiser_id FROM product_views WHERE advertiser_id IS NOT NULL)
  AND advertiser_id NOT IN (SELECT advertiser_id FROM ad_events WHERE advertiser_id IS NOT NULL)
