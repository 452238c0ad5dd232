-- Linear token-weight sentiment of every description.
WITH toks AS (
  SELECT article_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) AS token FROM news_articles
), sums AS (
  SELECT article_id, sum(coalesce(w.weight, 0)) AS z FROM toks LEFT JOIN sentiment_weights w USING (token) GROUP BY article_id
), scored AS (
  SELECT a.article_id,
         CASE WHEN a.description IS NULL OR regexp_full_match(a.description, '\s*') THEN NULL
              ELSE CAST(coalesce(s.z, 0) AS BIGINT) END AS z
  FROM news_articles a LEFT JOIN sums s USING (article_id)
)
SELECT article_id, CASE WHEN z IS NULL THEN NULL WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS description_sentiment, round(1 / (1 + exp(-abs(z) / 1000.0)), 4) AS description_sentiment_grade FROM scored
