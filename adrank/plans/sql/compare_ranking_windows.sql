-- Next-day views and clicks of lists built from 1, 7, 28 or all past days, for 2025-10-29 to 2025-11-29.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
ev AS (SELECT advertiser_id, product_id, day, 1 AS v, 0 AS i, 0 AS c FROM pv
       UNION ALL SELECT advertiser_id, product_id, day, 0, CAST(type = 'impression' AS INT), CAST(type = 'click' AS INT) FROM ae WHERE type IN ('impression', 'click')),
daily AS (SELECT advertiser_id, product_id, day, sum(v) AS v, sum(i) AS i, sum(c) AS c FROM ev
          WHERE day IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM allow) GROUP BY ALL),
cal AS (SELECT CAST(d AS DATE) AS r FROM generate_series(DATE '2025-10-29', DATE '2025-11-29', INTERVAL 1 DAY) t(d)),
w AS (SELECT unnest([1, 7, 28, 0]) AS w),
past AS (SELECT r, w, advertiser_id, product_id, sum(v) AS v, sum(i) AS i, sum(c) AS c
         FROM cal CROSS JOIN w JOIN daily ON day < r AND (w = 0 OR day >= r - w) GROUP BY ALL),
lists AS (SELECT 'top_20' AS model, r, w, advertiser_id, product_id FROM past WHERE v > 0
          QUALIFY row_number() OVER (PARTITION BY r, w, advertiser_id ORDER BY v DESC, product_id) <= 20
          UNION ALL SELECT 'top_20_ctr', r, w, advertiser_id, product_id FROM past WHERE c > 0
          QUALIFY row_number() OVER (PARTITION BY r, w, advertiser_id ORDER BY c / (c + i) DESC, product_id) <= 20),
drawn AS (SELECT model, w, count(DISTINCT (r, lists.advertiser_id)) AS n, sum(v) AS v, sum(c) AS c
          FROM lists LEFT JOIN daily ON day = r AND daily.advertiser_id = lists.advertiser_id AND daily.product_id = lists.product_id GROUP BY ALL),
total AS (SELECT sum(v) AS v, sum(c) AS c FROM daily JOIN cal ON day = r)
SELECT m.model, w.w AS window_days, coalesce(n, 0) AS lists, CAST(coalesce(drawn.v, 0) AS BIGINT) AS views,
       coalesce(drawn.v, 0) / nullif(total.v, 0) AS view_share, CAST(coalesce(drawn.c, 0) AS BIGINT) AS clicks,
       coalesce(drawn.c, 0) / nullif(total.c, 0) AS click_share
FROM (SELECT unnest(['top_20', 'top_20_ctr']) AS model) m CROSS JOIN w CROSS JOIN total
LEFT JOIN drawn ON drawn.model = m.model AND drawn.w = w.w
