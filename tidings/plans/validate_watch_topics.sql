-- Every watch entry with the first reason it is unusable, or ok, and whether its topic is searchable.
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
), early AS (
  SELECT *, CASE WHEN NOT active THEN 'inactive' WHEN no_feed THEN 'no_feed' WHEN no_topic THEN 'no_topic'
                 WHEN d_from IS NULL OR d_to IS NULL THEN 'bad_dates' WHEN d_from > d_to THEN 'reversed_dates'
                 WHEN NOT size_ok THEN 'bad_page_size' END AS reason
  FROM w
), days AS (
  SELECT watch_id, feed, topic, CAST(unnest(generate_series(d_from, d_to, INTERVAL 1 DAY)) AS DATE) AS day
  FROM early WHERE reason IS NULL
), crowded AS (
  SELECT feed, topic, day FROM days GROUP BY feed, topic, day HAVING count(*) > 1
), dup AS (
  SELECT DISTINCT watch_id FROM days JOIN crowded USING (feed, topic, day)
)
SELECT e.watch_id, coalesce(e.reason, CASE WHEN d.watch_id IS NOT NULL THEN 'duplicate_key' END, 'ok') AS reason, e.searchable
FROM early e LEFT JOIN dup d USING (watch_id)
