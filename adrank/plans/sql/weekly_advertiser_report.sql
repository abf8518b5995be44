-- One row per active advertiser and week with traffic in the week or the one before.
WITH days AS (
    SELECT advertiser_id, product_id, 'view' AS kind, date AS d FROM product_views
    UNION ALL SELECT advertiser_id, product_id, type, date FROM ad_events WHERE type IN ('impression', 'click')
), counted AS (
    SELECT advertiser_id, product_id, kind, try_cast(d[1:10] AS DATE) AS day
    FROM days
    WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
      AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
), weeks AS (
    SELECT CAST(w AS DATE) AS week_end FROM range(DATE '2025-10-18', DATE '2025-11-30', INTERVAL 7 DAY) t(w)
), products AS (
    SELECT advertiser_id, week_end, product_id,
        count(*) FILTER (kind = 'view' AND day > week_end - 7) AS views,
        count(*) FILTER (kind = 'view' AND day <= week_end - 7) AS previous_views,
        count(*) FILTER (kind = 'impression' AND day > week_end - 7) AS impressions,
        count(*) FILTER (kind = 'impression' AND day <= week_end - 7) AS previous_impressions,
        count(*) FILTER (kind = 'click' AND day > week_end - 7) AS clicks,
        count(*) FILTER (kind = 'click' AND day <= week_end - 7) AS previous_clicks
    FROM counted JOIN weeks ON day > week_end - 14 AND day <= week_end
    GROUP BY ALL
), ranked AS (
    SELECT *, views - previous_views AS change,
        row_number() OVER (PARTITION BY advertiser_id, week_end ORDER BY views - previous_views DESC, product_id) AS up,
        row_number() OVER (PARTITION BY advertiser_id, week_end ORDER BY views - previous_views, product_id) AS down
    FROM products
)
SELECT advertiser_id, week_end, sum(views)::BIGINT AS views, sum(previous_views)::BIGINT AS previous_views,
    sum(impressions)::BIGINT AS impressions, sum(previous_impressions)::BIGINT AS previous_impressions,
    sum(clicks)::BIGINT AS clicks, sum(previous_clicks)::BIGINT AS previous_clicks,
    coalesce(list({'product_id': product_id, 'change': change} ORDER BY up) FILTER (up <= 3 AND change > 0), []) AS gained,
    coalesce(list({'product_id': product_id, 'change': change} ORDER BY down) FILTER (down <= 3 AND change < 0), []) AS lost
FROM ranked GROUP BY advertiser_id, week_end
