-- Per UTC day: English headlines on 'harbour OR port', how many positive and negative, and their mean grade.
WITH p AS (
  SELECT article_id, sourceName, title, url, popularity, language,
         CAST(CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS DATE) AS date,
         regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks
  FROM news_articles
), topic AS (
  SELECT * FROM p WHERE language = 'en' AND date IS NOT NULL AND list_has_any(toks, ['harbour', 'port'])
), sums AS (
  SELECT article_id, sum(coalesce(w.weight, 0)) AS z
  FROM (SELECT article_id, unnest(toks) AS token FROM topic) LEFT JOIN sentiment_weights w USING (token)
  GROUP BY article_id
), scored AS (
  SELECT t.*, CASE WHEN t.title IS NULL OR regexp_full_match(t.title, '\s*') THEN NULL ELSE coalesce(s.z, 0) END AS z
  FROM topic t LEFT JOIN sums s USING (article_id)
), labelled AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS title_sentiment,
         round(1 / (1 + exp(-abs(z) / 1000.0)), 4) AS title_sentiment_grade
  FROM scored
)
SELECT date, count(*) AS articles,
       count(*) FILTER (WHERE title_sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE title_sentiment = 'NEGATIVE') AS negative,
       avg(title_sentiment_grade) AS avg_grade
FROM labelled GROUP BY date
