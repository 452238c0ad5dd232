-- Requests for 2024-01-01..2024-01-31 for every usable entry, ignoring its own dates; keys produced twice are dropped.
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
), used AS (
  SELECT * FROM w WHERE active AND NOT no_feed AND NOT no_topic AND size_ok
), per_day AS (
  SELECT *, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS day FROM used
)
SELECT feed, topic, day AS date, min('https://api.newsdesk.example/v2/everything?from=' || strftime(day, '%Y-%m-%d') || '&to=' || strftime(day, '%Y-%m-%d')
         || '&qInTitle=' || replace(replace(replace(url_encode(topic), '%20', '+'), '~', '%7E'), '%2A', '*') || '&sortBy=' || replace(replace(replace(url_encode(req_sort_by), '%20', '+'), '~', '%7E'), '%2A', '*')
         || '&language=' || replace(replace(replace(url_encode(req_language), '%20', '+'), '~', '%7E'), '%2A', '*') || '&pageSize=' || CAST(req_page_size AS VARCHAR)) AS url FROM per_day GROUP BY feed, topic, day HAVING count(*) = 1
