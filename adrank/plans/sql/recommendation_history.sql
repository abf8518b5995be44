-- Daily lists of 2025-11-03 to 2025-11-09 for advertisers in both models.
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
w AS (SELECT * FROM h WHERE rec_date BETWEEN DATE '2025-11-09' - 6 AND DATE '2025-11-09'),
both_models AS (SELECT advertiser_id FROM w GROUP BY 1 HAVING count(DISTINCT model) = 2)
SELECT advertiser_id, model, rec_date, list(product_id ORDER BY -coalesce(CAST(views AS DOUBLE), ctr), product_id) AS products
FROM w WHERE advertiser_id IN (SELECT advertiser_id FROM both_models) GROUP BY ALL
