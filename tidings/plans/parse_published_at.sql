-- Publication instant (UTC) and UTC day of every article; null when publishedAt is not exact ISO 8601 with offset.
WITH p AS (
  SELECT article_id,
         CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS published_utc
  FROM news_articles
)
SELECT article_id, published_utc, CAST(published_utc AS DATE) AS date FROM p
