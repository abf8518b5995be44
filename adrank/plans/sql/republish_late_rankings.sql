-- Each day's lists after each run, where they differ from those published before.
WITH pv AS (SELECT advertiser_id, product_id, 'view' AS type, date AS d, logged_at FROM product_views
    UNION ALL SELECT advertiser_id, product_id, type, date, logged_at FROM ad_events WHERE type IN ('impression', 'click')),
counted AS (
    SELECT advertiser_id, product_id, type, logged_at, try_cast(d[1:10] AS DATE) AS day FROM pv
    WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
      AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND try_cast(d[1:10] AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-11-29'
),
landed AS (
    SELECT *, greatest(CAST(logged_at - INTERVAL 1 HOUR AS DATE) + 1, day + 1) AS run FROM counted
), runs AS (
    SELECT DISTINCT type = 'view' AS viewed, day, advertiser_id, run FROM landed WHERE run <= DATE '2025-12-20'
), scores AS (
    SELECT * FROM (
        SELECT viewed, day, advertiser_id, runs.run, product_id,
            CASE WHEN viewed THEN count(*)::DOUBLE ELSE count(*) FILTER (type = 'click') / count(*) END AS score
        FROM runs JOIN landed USING (day, advertiser_id) WHERE landed.run <= runs.run AND viewed = (type = 'view')
        GROUP BY 1, 2, 3, 4, 5
    ) WHERE score > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY viewed, day, advertiser_id, run ORDER BY score DESC, product_id) AS rank FROM scores
), lists AS (
    SELECT viewed, day, advertiser_id, run, list(product_id ORDER BY rank) AS products FROM ranked WHERE rank <= 20 GROUP BY ALL
), changes AS (
    SELECT *, lag(products) OVER (PARTITION BY viewed, day, advertiser_id ORDER BY run) AS before FROM lists
)
SELECT CASE WHEN viewed THEN 'top_20' ELSE 'top_20_ctr' END AS model, advertiser_id, day + 1 AS rec_date, run AS published_on,
    (row_number() OVER (PARTITION BY viewed, day, advertiser_id ORDER BY run))::INT AS version, products
FROM changes WHERE before IS DISTINCT FROM products
