-- Stored lists holding a product more than once.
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
p AS (SELECT model, advertiser_id, rec_date, product_id, count(*) AS n,
             count(DISTINCT (views, clicks, impressions, ctr)) > 1 AS differs
      FROM h GROUP BY ALL)
SELECT model, advertiser_id, rec_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS products,
       count(*) FILTER (WHERE differs) AS conflicting
FROM p GROUP BY ALL HAVING max(n) > 1
