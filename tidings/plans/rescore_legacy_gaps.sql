-- Valid legacy labels kept; every other legacy row scored with the linear scorer.
WITH lab AS (
  SELECT *, regexp_full_match(coalesce(title_sentiment, ''), '(POSITIVE|NEGATIVE) \(([0-9]+(\.[0-9]+)?)\)') AS with_grade FROM legacy_scored
), parts AS (
  SELECT *,
         CASE WHEN with_grade THEN regexp_extract(title_sentiment, '^(POSITIVE|NEGATIVE)', 1)
              WHEN title_sentiment IN ('POSITIVE', 'NEGATIVE') THEN title_sentiment END AS word,
         CASE WHEN with_grade THEN regexp_extract(title_sentiment, '\(([0-9.]+)\)$', 1)
              WHEN title_sentiment IN ('POSITIVE', 'NEGATIVE') THEN title_sentiment_grade END AS g_text
  FROM lab
), typed AS (
  SELECT *, CASE WHEN word IS NOT NULL AND regexp_full_match(coalesce(g_text, ''), '[0-9]+(\.[0-9]+)?')
                      AND CAST(g_text AS DOUBLE) BETWEEN 0 AND 1 THEN CAST(g_text AS DOUBLE) END AS grade
  FROM parts
), src AS (SELECT * FROM typed), toks AS (
  SELECT csv_path, line_no, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS token FROM src
), sums AS (
  SELECT csv_path, line_no, sum(coalesce(w.weight, 0)) AS z FROM toks LEFT JOIN sentiment_weights w USING (token) GROUP BY ALL
), scored AS (
  SELECT s.*, CASE WHEN s.title IS NULL OR regexp_full_match(s.title, '\s*') THEN NULL ELSE coalesce(z.z, 0) END AS z
  FROM src s LEFT JOIN sums z USING (csv_path, line_no)
)
SELECT csv_path, line_no,
       CASE WHEN grade IS NOT NULL THEN word ELSE CASE WHEN z IS NULL THEN NULL WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END END AS title_sentiment,
       CASE WHEN grade IS NOT NULL THEN grade ELSE round(1 / (1 + exp(-abs(z) / 1000.0)), 4) END AS title_sentiment_grade,
       CASE WHEN grade IS NOT NULL THEN 'legacy' WHEN z IS NOT NULL THEN 'linear' END AS origin
FROM scored
