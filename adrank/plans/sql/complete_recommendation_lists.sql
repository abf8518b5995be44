-- For every date, each active advertiser's products by their latest earlier day, then by that day's score.
WITH events AS (
    SELECT 'top_20' AS model, advertiser_id, product_id, 'view' AS type, date AS d FROM product_views
    UNION ALL SELECT 'top_20_ctr', advertiser_id, product_id, type, date FROM ad_events WHERE type IN ('impression', 'click')
), scores AS (
    SELECT * FROM (
        SELECT model, advertiser_id, product_id, try_cast(d[1:10] AS DATE) AS day,
            CASE model WHEN 'top_20' THEN count(*)::DOUBLE ELSE count(*) FILTER (type = 'click') / count(*) END AS score
        FROM events
        WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
          AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND try_cast(d[1:10] AS DATE) IS NOT NULL
        GROUP BY 1, 2, 3, 4
    ) WHERE score > 0
), dates AS (
    SELECT CAST(r AS DATE) AS rec_date FROM range(DATE '2025-10-02', DATE '2025-12-01', INTERVAL 1 DAY) t(r)
), latest AS (
    SELECT model, advertiser_id, product_id, rec_date, max(day) AS source_day, arg_max(score, day) AS score
    FROM scores JOIN dates ON day < rec_date GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, advertiser_id, rec_date ORDER BY source_day DESC, score DESC, product_id) AS rank
    FROM latest
)
SELECT model, advertiser_id, product_id, rank::INT AS rank, score, source_day, rec_date FROM ranked WHERE rank <= 20
