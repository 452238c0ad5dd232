-- Runs of days on which a watched topic had more articles than on its average day.
WITH w AS (
  SELECT *,
         CASE WHEN regexp_full_match(coalesce(date_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_from AS DATE) END AS d_from,
         CASE WHEN regexp_full_match(coalesce(date_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_to AS DATE) END AS d_to,
         feed IS NULL OR regexp_full_match(feed, '\s*') AS no_feed,
         topic IS NULL OR regexp_full_match(topic, '\s*') AS no_topic,
         page_size IS NULL OR page_size BETWEEN 1 AND 100 AS size_ok,
         coalesce(list_bool_and(list_transform(string_split(topic, ' OR '),
                  lambda p: regexp_full_match(regexp_replace(p, '^\s+|\s+$', '', 'g'), '[\p{L}\p{N}]+'))), false) AS searchable,
         list_distinct(list_transform(string_split(topic, ' OR '), lambda p: lower(regexp_replace(p, '^\s+|\s+$', '', 'g')))) AS terms,
         coalesce(language, 'en') AS req_language, coalesce(sort_by, 'popularity') AS req_sort_by,
         coalesce(page_size, 100) AS req_page_size
  FROM watch_topics
), usable AS (
  SELECT * FROM w WHERE active AND NOT no_feed AND NOT no_topic AND size_ok AND d_from IS NOT NULL AND d_to IS NOT NULL
                    AND d_from <= d_to AND searchable
), latest AS (
  SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, article_id DESC) = 1
), arts AS (
  SELECT article_id, language, title, sourceName, CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS ts
  FROM latest
), pairs AS (
  SELECT u.watch_id, a.article_id, a.title, a.sourceName, CAST(a.ts AS DATE) AS date
  FROM usable u JOIN arts a ON a.language = u.req_language AND a.ts IS NOT NULL
   AND list_has_any(regexp_extract_all(lower(a.title), '[\p{L}\p{N}]+'), u.terms)
), toks AS (
  SELECT watch_id, date, article_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM pairs
), sums AS (
  SELECT watch_id, article_id, sum(coalesce(weight, 0)) AS z FROM toks LEFT JOIN sentiment_weights w ON w.token = term GROUP BY ALL
), days AS (
  SELECT watch_id, date, count(*) AS n FROM pairs GROUP BY ALL
), busy AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY watch_id ORDER BY date) AS INTEGER) AS run
  FROM (SELECT *, sum(n) OVER e AS total, count(*) OVER e AS active FROM days WINDOW e AS (PARTITION BY watch_id))
  WHERE n * active > total
)
SELECT watch_id, min(date) AS first_day, max(date) AS last_day, count(*) AS articles,
       first(date ORDER BY n DESC, date) AS peak_day, count(DISTINCT sourceName) AS publishers, count(*) FILTER (WHERE z >= 0) AS positive
FROM pairs JOIN busy USING (watch_id, date) JOIN sums USING (watch_id, article_id)
GROUP BY watch_id, run
