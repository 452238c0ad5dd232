-- The latest crawl of every url, with its UTC day.
SELECT * EXCLUDE (nth),
       CAST(CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
            THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS DATE) AS date
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, article_id DESC) AS nth FROM news_articles)
WHERE nth = 1
