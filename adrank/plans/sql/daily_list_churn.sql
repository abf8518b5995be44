-- Products entering and leaving each stored list against the previous one.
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
l AS (SELECT model, advertiser_id, rec_date, list(DISTINCT product_id) AS cur FROM h GROUP BY ALL),
p AS (SELECT *, lag(rec_date) OVER w AS prev_date, lag(cur) OVER w AS prev FROM l
      WINDOW w AS (PARTITION BY model, advertiser_id ORDER BY rec_date))
SELECT model, advertiser_id, rec_date, prev_date,
       CAST(len(cur) - len(list_intersect(cur, prev)) AS BIGINT) AS entered,
       CAST(len(prev) - len(list_intersect(prev, cur)) AS BIGINT) AS exited
FROM p WHERE prev_date IS NOT NULL
