-- Every stored reply once, good or bad, with the first failing check.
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
)
SELECT reply_id, feed, topic, date, page, CASE WHEN good THEN 'good' ELSE 'bad' END AS verdict, reason FROM c
