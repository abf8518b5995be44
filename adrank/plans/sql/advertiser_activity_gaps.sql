-- Days between the first and last day of either log, by rows not dated after they landed, on which a listed advertiser had no view, impression or click.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
ev AS (SELECT day, advertiser_id, logged_at FROM pv WHERE day IS NOT NULL
       UNION ALL SELECT day, advertiser_id, logged_at FROM ae WHERE day IS NOT NULL AND type IN ('impression', 'click')),
b AS (SELECT greatest(min(day), CAST(min(logged_at) AS DATE)) AS lo, max(day) FILTER (WHERE day <= CAST(logged_at AS DATE)) AS hi FROM ev),
cal AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT allow.advertiser_id, cal.day FROM allow, cal
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.advertiser_id = allow.advertiser_id AND ev.day = cal.day)
