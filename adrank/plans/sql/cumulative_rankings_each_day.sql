-- The cumulative most-viewed ranking for every day from 2025-10-01 to 2025-11-29.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
pvc AS (SELECT * FROM pv WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow)),
daily AS (SELECT day, advertiser_id, product_id, count(*) AS n FROM pvc WHERE day <= DATE '2025-11-29' GROUP BY ALL),
cal AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-10-01', DATE '2025-11-29', INTERVAL 1 DAY) t(d)),
c AS (SELECT cal.as_of, advertiser_id, product_id, sum(n) AS views FROM cal JOIN daily ON daily.day <= cal.as_of GROUP BY ALL)
SELECT advertiser_id, product_id, CAST(views AS BIGINT) AS views,
       CAST(row_number() OVER (PARTITION BY as_of, advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       as_of AS rec_date
FROM c
QUALIFY rank <= 20
