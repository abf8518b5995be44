-- Seven-day variety of every advertiser for every date of the stored history.
WITH h AS (
    SELECT 'top_20' AS model, adv_id AS advertiser_id, product_id, CAST(cantidad AS BIGINT) AS views,
           CAST(NULL AS BIGINT) AS clicks, CAST(NULL AS BIGINT) AS impressions, CAST(NULL AS DOUBLE) AS ctr,
           CAST(substr(fecha_recom, 1, 10) AS DATE) AS rec_date
    FROM top_20
    UNION ALL
    SELECT 'top_20_ctr', adv_id, product_id, NULL, CAST(click AS BIGINT), CAST(impression AS BIGINT),
           CAST(clickthroughrate AS DOUBLE), CAST(substr(fecha_recom, 1, 10) AS DATE)
    FROM top_20_ctr
),
b AS (SELECT min(rec_date) AS lo, max(rec_date) AS hi FROM h),
cal AS (SELECT CAST(d AS DATE) AS as_of FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT as_of, advertiser_id, count(DISTINCT product_id) AS products
FROM cal JOIN h ON h.rec_date BETWEEN cal.as_of - 6 AND cal.as_of
GROUP BY ALL
