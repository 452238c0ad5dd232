-- Rank of every dated article within its language and UTC day: popularity desc (nulls last), url, article_id.
WITH p AS (
  SELECT article_id, language, url, popularity,
         CAST(CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS DATE) AS date
  FROM news_articles
)
SELECT article_id, language, date,
       CAST(row_number() OVER (PARTITION BY language, date ORDER BY popularity DESC NULLS LAST, url, article_id) AS INTEGER) AS rank
FROM p WHERE language IS NOT NULL AND date IS NOT NULL
