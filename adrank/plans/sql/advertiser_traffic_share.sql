-- Share of all views per advertiser, ranked.
WITH pv AS (SELECT advertiser_id, product_id, logged_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM product_views),
c AS (SELECT advertiser_id, count(*) AS views FROM pv WHERE day IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY 1)
SELECT advertiser_id, views, CAST(views AS DOUBLE) / sum(views) OVER () AS share,
       CAST(row_number() OVER (ORDER BY views DESC, advertiser_id) AS INTEGER) AS rank
FROM c
