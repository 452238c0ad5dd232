-- Requests of the valid watch list that still lack a good page, with the first such page and its attempts.
WITH w AS (
  SELECT *,
         CASE WHEN regexp_full_match(coalesce(date_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_from AS DATE) END AS d_from,
         CASE WHEN regexp_full_match(coalesce(date_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_to AS DATE) END AS d_to,
         coalesce(language, 'en') AS req_language, coalesce(sort_by, 'popularity') AS req_sort_by,
         coalesce(page_size, 100) AS req_page_size
  FROM watch_topics
), valid AS (
  SELECT * FROM w WHERE active AND feed IS NOT NULL AND NOT regexp_full_match(feed, '\s*')
    AND topic IS NOT NULL AND NOT regexp_full_match(topic, '\s*')
    AND d_from IS NOT NULL AND d_to IS NOT NULL AND d_from <= d_to AND (page_size IS NULL OR page_size BETWEEN 1 AND 100)
), per_day AS (
  SELECT *, CAST(unnest(generate_series(d_from, d_to, INTERVAL 1 DAY)) AS DATE) AS day FROM valid
), requests AS (
  SELECT feed, topic, day AS date,
         min('https://api.newsdesk.example/v2/everything?from=' || strftime(day, '%Y-%m-%d') || '&to=' || strftime(day, '%Y-%m-%d')
             || '&qInTitle=' || replace(replace(replace(url_encode(topic), '%20', '+'), '~', '%7E'), '%2A', '*') || '&sortBy=' || replace(replace(replace(url_encode(req_sort_by), '%20', '+'), '~', '%7E'), '%2A', '*')
             || '&language=' || replace(replace(replace(url_encode(req_language), '%20', '+'), '~', '%7E'), '%2A', '*') || '&pageSize=' || CAST(req_page_size AS VARCHAR)) AS url
  FROM per_day GROUP BY feed, topic, day HAVING count(*) = 1
), replies AS (
  SELECT DISTINCT ON (reply_id) reply_id, feed, topic, date, page,
         http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND coalesce(json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'ok', false)
         AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) AS good
  FROM raw_replies
), tops AS (
  SELECT q.feed, q.topic, q.date, q.url, coalesce(max(r.page), 1) AS m
  FROM requests q LEFT JOIN replies r USING (feed, topic, date) GROUP BY ALL
), missing AS (
  SELECT t.feed, t.topic, t.date, t.url, min(p.page) AS next_page
  FROM tops t, (SELECT unnest(generate_series(1, t.m)) AS page) AS p
  WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.feed = t.feed AND r.topic = t.topic AND r.date = t.date
                    AND r.page = p.page AND r.good)
  GROUP BY ALL
)
SELECT m.feed, m.topic, m.date, m.url, CAST(m.next_page AS INTEGER) AS next_page,
       (SELECT count(DISTINCT r.reply_id) FROM replies r WHERE r.feed = m.feed AND r.topic = m.topic
         AND r.date = m.date AND r.page = m.next_page) AS attempts
FROM missing m
