-- Jaccard similarity of the two models' product sets per advertiser and date.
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
a AS (SELECT DISTINCT advertiser_id, rec_date, product_id FROM h WHERE model = 'top_20'),
b AS (SELECT DISTINCT advertiser_id, rec_date, product_id FROM h WHERE model = 'top_20_ctr'),
k AS (SELECT DISTINCT advertiser_id, rec_date FROM a INTERSECT SELECT DISTINCT advertiser_id, rec_date FROM b),
s AS (SELECT k.advertiser_id, k.rec_date,
             (SELECT count(*) FROM a JOIN b USING (advertiser_id, rec_date, product_id)
              WHERE a.advertiser_id = k.advertiser_id AND a.rec_date = k.rec_date) AS shared,
             (SELECT count(*) FROM (SELECT product_id FROM a WHERE a.advertiser_id = k.advertiser_id AND a.rec_date = k.rec_date
                                     UNION SELECT product_id FROM b WHERE b.advertiser_id = k.advertiser_id AND b.rec_date = k.rec_date)) AS combined
      FROM k)
SELECT advertiser_id, rec_date, shared, combined, CAST(shared AS DOUBLE) / combined AS jaccard FROM s
