-- Per publisher and UTC day: labelled English headlines and the share that is positive.
WITH p AS (
  SELECT article_id, sourceName, title,
         CAST(CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS DATE) AS date
  FROM news_articles WHERE language = 'en' AND sourceName IS NOT NULL
), toks AS (
  SELECT article_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS token FROM p
), sums AS (
  SELECT article_id, sum(coalesce(w.weight, 0)) AS z FROM toks LEFT JOIN sentiment_weights w USING (token) GROUP BY article_id
), labelled AS (
  SELECT p.sourceName, p.date,
         CASE WHEN p.title IS NULL OR regexp_full_match(p.title, '\s*') THEN NULL
              WHEN coalesce(s.z, 0) >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label
  FROM p LEFT JOIN sums s USING (article_id) WHERE p.date IS NOT NULL
)
SELECT sourceName, date, count(label) AS labelled,
       count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE label = 'POSITIVE') / count(label) AS share_positive
FROM labelled GROUP BY sourceName, date HAVING count(label) > 0
