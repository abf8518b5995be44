-- Products tied at the end of a list: next-day traffic of those listed against those left out.
WITH pv AS (SELECT advertiser_id, product_id, 'view' AS type, date AS d, logged_at FROM product_views
    UNION ALL SELECT advertiser_id, product_id, type, date, logged_at FROM ad_events WHERE type IN ('impression', 'click')),
counted AS (
    SELECT advertiser_id, product_id, type, logged_at, try_cast(d[1:10] AS DATE) AS day FROM pv
    WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
      AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND try_cast(d[1:10] AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-11-29'
),
scores AS (
    SELECT * FROM (
        SELECT m.model, day, advertiser_id, product_id,
            CASE m.model WHEN 'top_20' THEN (count(*) FILTER (type = 'view'))::DOUBLE
                ELSE (count(*) FILTER (type = 'click')) / nullif(count(*) FILTER (type <> 'view'), 0) END AS score
        FROM counted, (VALUES ('top_20'), ('top_20_ctr')) m(model)
        WHERE logged_at < day + INTERVAL 25 HOUR AND day < DATE '2025-11-29'
        GROUP BY 1, 2, 3, 4
    ) WHERE score > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, day, advertiser_id ORDER BY score DESC, product_id) AS rank FROM scores
), edges AS (
    SELECT a.model, a.day, a.advertiser_id, a.score
    FROM ranked a JOIN ranked b USING (model, day, advertiser_id, score) WHERE a.rank = 20 AND b.rank = 21
), shown AS (
    SELECT day - 1 AS day, advertiser_id, product_id, count(*) FILTER (type = 'view') AS views,
        count(*) FILTER (type = 'impression') AS impressions, count(*) FILTER (type = 'click') AS clicks
    FROM counted GROUP BY ALL
), members AS (
    SELECT r.model, r.day, r.advertiser_id, r.rank <= 20 AS listed, m.measure,
        coalesce(CASE m.measure WHEN 'views' THEN s.views WHEN 'impressions' THEN s.impressions ELSE s.clicks END, 0) AS n
    FROM ranked r JOIN edges USING (model, day, advertiser_id, score)
    LEFT JOIN shown s USING (day, advertiser_id, product_id), (VALUES ('views'), ('impressions'), ('clicks')) m(measure)
), trials AS (
    SELECT model, measure, avg(n) FILTER (listed) AS a, avg(n) FILTER (NOT listed) AS b
    FROM members GROUP BY model, measure, day, advertiser_id
)
SELECT model, measure, count(a) AS trials, avg(a) AS listed_mean, avg(b) AS unlisted_mean,
    stddev_samp(a - b) / sqrt(count(a)) AS standard_error
FROM (VALUES ('top_20'), ('top_20_ctr')) m(model) CROSS JOIN (VALUES ('views'), ('impressions'), ('clicks')) k(measure)
LEFT JOIN trials USING (model, measure) GROUP BY model, measure
