-- The 20 most recently published articles of every publisher.
WITH p AS (
  SELECT article_id, sourceName, url,
         CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS published_utc
  FROM news_articles
), r AS (
  SELECT sourceName,
         CAST(row_number() OVER (PARTITION BY sourceName ORDER BY published_utc DESC, url, article_id) AS INTEGER) AS rank,
         article_id, published_utc
  FROM p WHERE sourceName IS NOT NULL AND published_utc IS NOT NULL
)
SELECT * FROM r WHERE rank <= 20
