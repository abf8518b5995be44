-- Both models over all history through 2025-11-14, stamped 2025-11-14.
WITH pv AS (SELECT advertiser_id, product_id, 'view' AS type, date AS d, logged_at FROM product_views
    UNION ALL SELECT advertiser_id, product_id, type, date, logged_at FROM ad_events WHERE type IN ('impression', 'click')),
counted AS (
    SELECT advertiser_id, product_id, type, logged_at, try_cast(d[1:10] AS DATE) AS day FROM pv
    WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
      AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND try_cast(d[1:10] AS DATE) <= DATE '2025-11-14'
),
counts AS (
    SELECT advertiser_id, product_id, count(*) FILTER (type = 'view') AS views, count(*) FILTER (type = 'click') AS clicks,
        count(*) FILTER (type = 'impression') AS impressions
    FROM counted GROUP BY advertiser_id, product_id
), rates AS (
    SELECT *, CASE WHEN impressions = 0 THEN CAST('inf' AS DOUBLE) ELSE clicks / impressions END AS ctr FROM counts WHERE clicks > 0
)
SELECT 'top_20' AS model, advertiser_id, product_id,
    (row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id))::INT AS rank,
    views, NULL::BIGINT AS clicks, NULL::BIGINT AS impressions, NULL::DOUBLE AS ctr, DATE '2025-11-14' AS rec_date
FROM counts WHERE views > 0 QUALIFY rank <= 20
UNION ALL
SELECT 'top_20_ctr', advertiser_id, product_id,
    (row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id))::INT AS place,
    NULL, clicks, impressions, ctr, DATE '2025-11-14'
FROM rates QUALIFY place <= 20
