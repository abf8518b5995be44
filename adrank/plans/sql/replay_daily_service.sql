-- Weekly reports after each daily run from 2025-10-01 to 2025-11-29, each run seeing only what had landed by 01:00 UTC of the next day.
WITH allow AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL),
pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
ae AS (SELECT advertiser_id, product_id, type, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM ad_events),
ev AS (SELECT advertiser_id, product_id, day, logged_at, 1 AS v, 0 AS i, 0 AS c FROM pv
       UNION ALL SELECT advertiser_id, product_id, day, logged_at, 0, CAST(type = 'impression' AS INT), CAST(type = 'click' AS INT) FROM ae WHERE type IN ('impression', 'click')),
daily AS (SELECT advertiser_id, product_id, day, sum(v) AS v, sum(i) AS i, sum(c) AS c FROM ev
          WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-11-29' AND product_id IS NOT NULL
            AND epoch_us(logged_at) < epoch_us(CAST(day AS TIMESTAMP)) + 25 * 3600000000
            AND advertiser_id IN (SELECT advertiser_id FROM allow) GROUP BY ALL),
lists AS (SELECT 1 AS model, day + 1 AS rec, advertiser_id, product_id FROM daily WHERE v > 0
          QUALIFY row_number() OVER (PARTITION BY day, advertiser_id ORDER BY v DESC, product_id) <= 20
          UNION ALL SELECT 2, day + 1, advertiser_id, product_id FROM daily WHERE c > 0
          QUALIFY row_number() OVER (PARTITION BY day, advertiser_id ORDER BY c / (c + i) DESC, product_id) <= 20),
cal AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-10-02', DATE '2025-11-30', INTERVAL 1 DAY) t(d)),
shown AS (SELECT as_of, advertiser_id, product_id, count(*) AS times, count(*) - count(DISTINCT rec) AS matches
          FROM cal JOIN lists ON rec BETWEEN as_of - 6 AND as_of GROUP BY ALL)
SELECT as_of, advertiser_id, count(*) AS products, CAST(sum(matches) AS BIGINT) AS matches,
       list({'product_id': product_id, 'times': times} ORDER BY times DESC, product_id)[1:3] AS most_recommended
FROM shown GROUP BY ALL
