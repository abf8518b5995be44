-- Three advertisers with the fewest distinct recommended products.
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
v AS (SELECT advertiser_id, count(DISTINCT product_id) AS products FROM w GROUP BY 1)
SELECT advertiser_id, products, CAST(row_number() OVER (ORDER BY products, advertiser_id) AS INTEGER) AS rank FROM v QUALIFY rank <= 3
