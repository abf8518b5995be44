-- Per log and day: rows, rows landing at or after the next day's 01:00 UTC, and their share.
WITH pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
x AS (SELECT 'product_views' AS log, day, logged_at FROM pv WHERE day IS NOT NULL
      UNION ALL SELECT 'ad_events', day, logged_at FROM ae WHERE day IS NOT NULL)
SELECT log, day, count(*) AS rows, count(*) FILTER (WHERE NOT (epoch_us(logged_at) < ((day - DATE '1970-01-01') + 1) * 86400000000 + 3600000000)) AS late_rows,
       CAST(count(*) FILTER (WHERE NOT (epoch_us(logged_at) < ((day - DATE '1970-01-01') + 1) * 86400000000 + 3600000000)) AS DOUBLE) / count(*) AS late_share
FROM x GROUP BY ALL
