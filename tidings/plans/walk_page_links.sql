-- Each slice's walk over next links from its current page-1 reply, with the reason it stopped (at most 5 pages).
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (reply_id) * FROM (SELECT * FROM raw_replies)
), v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed FROM r
), c AS (
  SELECT *, feed IS NOT NULL AND topic IS NOT NULL AND http_status = 200 AND parsed
            AND coalesce(json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'ok', false)
            AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) AS good
  FROM v
), cur AS (
  SELECT * FROM c WHERE good
  QUALIFY row_number() OVER (PARTITION BY feed, topic, date, page ORDER BY received_at DESC, reply_id DESC) = 1
), slices AS (
  SELECT feed, topic, date, bool_or(NOT page_good) AS failed
  FROM (SELECT feed, topic, date, page, bool_or(good) AS page_good FROM c
        WHERE feed IS NOT NULL AND topic IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
), silver AS (
  SELECT k.feed, k.topic, k.date, k.page, CAST(e.key AS INTEGER) AS pos,
         json_extract_string(e.value, '$.source.id') AS sourceId,
         json_extract_string(e.value, '$.source.name') AS sourceName,
         json_extract_string(e.value, '$.author') AS author,
         json_extract_string(e.value, '$.title') AS title,
         json_extract_string(e.value, '$.description') AS description,
         json_extract_string(e.value, '$.urlToImage') AS urlToImage,
         json_extract_string(e.value, '$.publishedAt') AS publishedAt,
         json_extract_string(e.value, '$.content') AS content
  FROM (SELECT cur.* FROM cur JOIN slices s USING (feed, topic, date) WHERE NOT s.failed) AS k,
       json_each(k.body, '$.articles') AS e
  WHERE e.type = 'OBJECT' AND json_extract_string(e.value, '$.title') IS NOT NULL
), by_url AS (
  SELECT feed, topic, date, request_url, arg_min(page, page) AS page, arg_min(link_next, page) AS link_next
  FROM cur GROUP BY ALL
), walk(feed, topic, date, pages, urls, last_url, link, stop) AS (
  SELECT feed, topic, date, [page], [request_url], request_url, link_next, CAST(NULL AS VARCHAR) FROM cur WHERE page = 1
  UNION ALL
  SELECT w.feed, w.topic, w.date,
         CASE WHEN nxt.stop IS NULL THEN list_append(w.pages, b.page) ELSE w.pages END,
         CASE WHEN nxt.stop IS NULL THEN list_append(w.urls, w.link) ELSE w.urls END,
         CASE WHEN nxt.stop IS NULL THEN w.link ELSE w.last_url END,
         CASE WHEN nxt.stop IS NULL THEN b.link_next ELSE w.link END,
         nxt.stop
  FROM walk w
  LEFT JOIN by_url b ON b.feed = w.feed AND b.topic = w.topic AND b.date = w.date AND b.request_url = w.link,
  LATERAL (SELECT CASE
      WHEN w.link IS NULL THEN 'end'
      WHEN len(w.pages) >= 5 THEN 'limit'
      WHEN lower(regexp_extract(w.link, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) <> lower(regexp_extract(w.last_url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1))
        OR lower(regexp_extract(w.link, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))
           <> lower(regexp_extract(w.last_url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) THEN 'other_host'
      WHEN list_contains(w.urls, w.link) THEN 'cycle'
      WHEN b.page IS NULL THEN 'not_stored' END AS stop) AS nxt
  WHERE w.stop IS NULL
)
SELECT feed, topic, date, pages, stop FROM walk WHERE stop IS NOT NULL
