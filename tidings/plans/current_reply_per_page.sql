-- The latest good reply of every page, with distinct good and bad replies of that page.
WITH r AS (
  SELECT DISTINCT ON (reply_id) * FROM raw_replies
), v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed FROM r
), f AS (
  SELECT *,
         CASE WHEN parsed AND json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS status,
         CASE WHEN parsed AND json_type(body, '$.totalResults') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.totalResults') AS BIGINT) END AS total_results,
         CASE WHEN parsed AND json_type(body, '$.articles') = 'ARRAY' THEN CAST(json_array_length(body, '$.articles') AS INTEGER) END AS n_articles
  FROM v
), g AS (
  SELECT *, CASE WHEN feed IS NULL OR topic IS NULL THEN 'missing_key'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN NOT parsed THEN 'corrupt'
                 WHEN status IS NULL OR status <> 'ok' THEN 'api_error'
                 WHEN n_articles IS NULL THEN 'no_articles' END AS reason
  FROM f
), c AS (
  SELECT *, reason IS NULL AS good FROM g
), cur AS (
  SELECT * FROM c WHERE good
  QUALIFY row_number() OVER (PARTITION BY feed, topic, date, page ORDER BY received_at DESC, reply_id DESC) = 1
), pages AS (
  SELECT feed, topic, date, page, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad
  FROM c WHERE feed IS NOT NULL AND topic IS NOT NULL GROUP BY ALL
), slices AS (
  SELECT feed, topic, date, bool_or(n_good = 0) AS failed,
         list_sort(list(page) FILTER (WHERE n_good = 0)) AS failed_pages, count(*) AS n_pages
  FROM pages GROUP BY ALL
)
SELECT cur.feed, cur.topic, cur.date, cur.page, cur.reply_id, make_timestamp(epoch_us(cur.received_at)) AS received_at, p.n_good, p.n_bad
FROM cur JOIN pages p USING (feed, topic, date, page)
