-- Each active advertiser's 20 most viewed products on 2025-11-14, stamped 2025-11-15.
WITH allow AS (
    SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL
),
v AS (
    SELECT advertiser_id, product_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM product_views
),
c AS (
    SELECT advertiser_id, product_id, count(*) AS views
    FROM v
    WHERE day = DATE '2025-11-14' AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM allow)
    GROUP BY advertiser_id, product_id
)
SELECT advertiser_id, product_id, CAST(views AS BIGINT) AS views,
       CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       DATE '2025-11-15' AS rec_date
FROM c
QUALIFY rank <= 20
