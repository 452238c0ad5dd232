-- How often the linear scorer agrees with people, by its label and the tenth of its confidence.
WITH labelled AS (
  SELECT headline_id, title, label FROM labelled_headlines
  WHERE label IN ('POSITIVE', 'NEGATIVE') AND title IS NOT NULL AND NOT regexp_full_match(title, '\s*')
), toks AS (
  SELECT headline_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS token FROM labelled
), sums AS (
  SELECT headline_id, sum(weight) AS z FROM toks JOIN sentiment_weights USING (token) GROUP BY ALL
), scored AS (
  SELECT label, CASE WHEN coalesce(z, 0) >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS title_sentiment,
         round(1 / (1 + exp(-abs(coalesce(z, 0)) / 1000)), 4) AS grade
  FROM labelled LEFT JOIN sums USING (headline_id)
)
SELECT title_sentiment, CAST(least(floor(round(grade * 10000) / 1000), 9) AS INTEGER) AS band, count(*) AS headlines,
       count(*) FILTER (WHERE label = title_sentiment) AS correct, count(*) FILTER (WHERE label = title_sentiment) / count(*) AS share_correct, avg(grade) AS avg_grade
FROM scored GROUP BY ALL
