-- Articles published on a UTC day from 2024-02-01 to 2024-02-29.
WITH p AS (
  SELECT article_id,
         CAST(CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS DATE) AS date
  FROM news_articles
)
SELECT article_id, date FROM p WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
