-- Urls that only one of two successive good replies of a page has, or whose titles differ.
WITH good AS (
  SELECT DISTINCT ON (reply_id) * FROM raw_replies
  WHERE feed IS NOT NULL AND topic IS NOT NULL AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'ok' AND json_type(body, '$.articles') = 'ARRAY'
), chain AS (
  SELECT *, lag(reply_id) OVER (PARTITION BY feed, topic, date, page ORDER BY received_at, reply_id) AS previous_reply_id FROM good
), urls AS (
  SELECT reply_id, json_extract_string(e.value, '$.url') AS url,
         coalesce(list_sort(list(DISTINCT json_extract_string(e.value, '$.title')) FILTER (WHERE json_extract_string(e.value, '$.title') IS NOT NULL)), []) AS titles
  FROM good, json_each(body, '$.articles') AS e WHERE e.type = 'OBJECT' AND json_type(e.value, '$.url') = 'VARCHAR' GROUP BY ALL
), after AS (
  SELECT c.reply_id, u.url, u.titles FROM chain c JOIN urls u USING (reply_id) WHERE previous_reply_id IS NOT NULL
), before AS (
  SELECT c.reply_id, u.url, u.titles FROM chain c JOIN urls u ON u.reply_id = c.previous_reply_id
), compared AS (
  SELECT reply_id, url, b.titles AS titles_before, a.titles AS titles_after FROM after a FULL JOIN before b USING (reply_id, url)
)
SELECT c.feed, c.topic, c.date, c.page, c.previous_reply_id, reply_id, url,
       CASE WHEN titles_before IS NULL THEN 'added' WHEN titles_after IS NULL THEN 'removed' ELSE 'retitled' END AS change, titles_before, titles_after
FROM compared JOIN chain c USING (reply_id) WHERE titles_before IS DISTINCT FROM titles_after
