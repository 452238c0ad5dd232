-- Every (usable watch entry, article) pair: same language, a day in range, a topic word in the title.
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
), arts AS (
  SELECT article_id, language, url, popularity, title, CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS ts,
         list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS toks
  FROM news_articles
), pairs AS (
  SELECT u.watch_id, u.req_sort_by AS sort_by, u.req_page_size AS page_size, a.*, CAST(a.ts AS DATE) AS date
  FROM usable u JOIN arts a ON a.language = u.req_language AND CAST(a.ts AS DATE) BETWEEN u.d_from AND u.d_to
   AND list_has_any(a.toks, u.terms)
)
SELECT watch_id, article_id, date FROM pairs
