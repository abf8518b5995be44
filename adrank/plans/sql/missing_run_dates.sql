-- Dates without stored rows strictly inside each model's stored range.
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
b AS (SELECT model, min(rec_date) AS lo, max(rec_date) AS hi FROM h GROUP BY 1),
cal AS (SELECT model, CAST(d AS DATE) AS rec_date FROM b, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) t(d) WHERE hi - lo >= 2)
SELECT model, rec_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.model = cal.model AND h.rec_date = cal.rec_date)
