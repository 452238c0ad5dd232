-- The ten words that moved a watched topic's mean headline score most from one week to the next.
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
), weeks AS (
  SELECT watch_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS n FROM pairs GROUP BY ALL
), words AS (
  SELECT watch_id, CAST(date_trunc('week', date) AS DATE) AS week, term, sum(weight) AS total
  FROM toks JOIN sentiment_weights w ON w.token = term GROUP BY ALL
), compared AS (
  SELECT w.watch_id, w.week, w.n, b.n AS n_before FROM weeks w JOIN weeks b ON b.watch_id = w.watch_id AND b.week = w.week - 7
), named AS (
  SELECT watch_id, week, term FROM words UNION SELECT watch_id, week + 7, term FROM words
), moved AS (
  SELECT c.*, t.term, coalesce(x.total, 0) AS now, coalesce(y.total, 0) AS before
  FROM compared c JOIN named t ON t.watch_id = c.watch_id AND t.week = c.week
  LEFT JOIN words x ON x.watch_id = c.watch_id AND x.week = c.week AND x.term = t.term
  LEFT JOIN words y ON y.watch_id = c.watch_id AND y.week = c.week - 7 AND y.term = t.term
), averaged AS (
  SELECT *, sum(now) OVER (PARTITION BY watch_id, week) / n AS avg_score, sum(before) OVER (PARTITION BY watch_id, week) / n_before AS avg_before FROM moved
)
SELECT watch_id, week, CAST(row_number() OVER (PARTITION BY watch_id, week ORDER BY abs(now * n_before - before * n) DESC, term) AS INTEGER) AS rank,
       term, now / n - before / n_before AS shift, avg_score, avg_before
FROM averaged WHERE now * n_before <> before * n QUALIFY rank <= 10
