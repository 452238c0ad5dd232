-- Legacy scored rows with keys from the CSV path and a typed label and grade (nulls when malformed).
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
), m AS (
  SELECT *, regexp_matches(csv_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$') AS shaped,
         regexp_extract(csv_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$', ['layer', 'feed', 'topic', 'day', 'topic2', 'day2', 'ext']) AS g
  FROM typed
), p AS (
  SELECT *, coalesce(shaped AND g.topic = g.topic2 AND g.day = g.day2 AND try_cast(g.day AS DATE) IS NOT NULL, false) AS valid FROM m
)
SELECT csv_path, line_no,
       CASE WHEN valid AND g.layer = 'silver raw' AND g.ext = 'csv' THEN g.feed END AS feed,
       CASE WHEN valid AND g.layer = 'silver raw' AND g.ext = 'csv' THEN g.topic END AS topic,
       CASE WHEN valid AND g.layer = 'silver raw' AND g.ext = 'csv' THEN CAST(g.day AS DATE) END AS date,
       sourceId, sourceName, author, title, description, urlToImage, publishedAt, content,
       CASE WHEN grade IS NOT NULL THEN word END AS title_sentiment, grade AS title_sentiment_grade
FROM p
