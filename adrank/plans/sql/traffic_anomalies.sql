-- Days on which a listed advertiser's views, impressions or clicks leave the level of the 14 days before.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
ev AS (SELECT advertiser_id, day, 'views' AS measure FROM pv UNION ALL SELECT advertiser_id, day, type || 's' FROM ae WHERE type IN ('impression', 'click')),
n AS (SELECT advertiser_id, day, measure, count(*) AS n FROM ev WHERE day IS NOT NULL GROUP BY ALL),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-10-01', DATE '2025-11-29', INTERVAL 1 DAY) t(d)),
m AS (SELECT unnest(['views', 'impressions', 'clicks']) AS measure),
f AS (SELECT allow.advertiser_id, cal.day, m.measure, coalesce(n.n, 0) AS n
      FROM allow CROSS JOIN cal CROSS JOIN m LEFT JOIN n USING (advertiser_id, day, measure)),
b AS (SELECT x.advertiser_id, x.day, x.measure, any_value(x.n) AS observed, median(y.n) AS baseline, list(y.n) AS before
      FROM f x JOIN f y ON x.advertiser_id = y.advertiser_id AND x.measure = y.measure AND y.day BETWEEN x.day - 14 AND x.day - 1
      WHERE x.day >= DATE '2025-10-15' GROUP BY ALL),
s AS (SELECT *, list_aggregate(list_transform(before, lambda v: abs(v - baseline)), 'median') AS spread FROM b)
SELECT advertiser_id, day, measure, observed, CAST(baseline AS DOUBLE) AS baseline, CAST(spread AS DOUBLE) AS spread
FROM s WHERE abs(observed - baseline) > 6 * greatest(spread, 1)
