-- The allow-list as a set of exact ids.
SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL
