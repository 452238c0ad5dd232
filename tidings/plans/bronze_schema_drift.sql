-- Every field and JSON type of the replies' envelopes, articles and sources.
WITH bodies AS (
  SELECT DISTINCT ON (reply_id) reply_id, received_at, CAST(body AS JSON) AS body FROM raw_replies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), articles AS (
  SELECT received_at, e.value AS article FROM bodies, json_each(body, '$.articles') AS e WHERE json_type(body, '$.articles') = 'ARRAY' AND e.type = 'OBJECT'
), objects AS (
  SELECT 'envelope' AS level, received_at, body AS object FROM bodies
  UNION ALL SELECT 'article', received_at, article FROM articles
  UNION ALL SELECT 'source', received_at, json_extract(article, '$.source') FROM articles WHERE json_type(article, '$.source') = 'OBJECT'
), fields AS (
  SELECT level, received_at, e.key AS field,
         CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('OBJECT', 'ARRAY', 'NULL', 'BOOLEAN') THEN lower(e.type) ELSE 'number' END AS type
  FROM objects, json_each(object) AS e
)
SELECT level, field, type, count(*) AS objects, make_timestamp(epoch_us(min(received_at))) AS first_seen, make_timestamp(epoch_us(max(received_at))) AS last_seen,
       (type = 'null' OR type = CASE WHEN field IN ('totalResults') THEN 'number' WHEN field = 'articles' THEN 'array' WHEN field = 'source' THEN 'object' ELSE 'string' END)
       AND CASE level WHEN 'envelope' THEN field IN ('status', 'totalResults', 'articles') WHEN 'source' THEN field IN ('id', 'name')
           ELSE field IN ('source', 'author', 'title', 'description', 'url', 'urlToImage', 'publishedAt', 'content') END AS expected
FROM fields GROUP BY ALL
