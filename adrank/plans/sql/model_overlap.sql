-- Shared recommendations per date and advertiser, 2025-11-03 to 2025-11-09.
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
w AS (SELECT * FROM h WHERE rec_date BETWEEN DATE '2025-11-09' - 6 AND DATE '2025-11-09')
SELECT a.rec_date, a.advertiser_id, count(*) AS matches
FROM w a JOIN w b ON a.advertiser_id = b.advertiser_id AND a.product_id = b.product_id AND a.rec_date = b.rec_date
WHERE a.model = 'top_20' AND b.model = 'top_20_ctr'
GROUP BY ALL
