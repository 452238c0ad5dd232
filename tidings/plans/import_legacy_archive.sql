-- Silver rows of every valid legacy envelope (page 1), keys from the blob path.
WITH m AS (
  SELECT *, regexp_matches(blob_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$') AS shaped,
         regexp_extract(blob_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$', ['layer', 'feed', 'topic', 'day', 'topic2', 'day2', 'ext']) AS g
  FROM archive_blobs
), p AS (
  SELECT *, coalesce(shaped AND g.topic = g.topic2 AND g.day = g.day2 AND try_cast(g.day AS DATE) IS NOT NULL, false) AS valid FROM m
), good AS (
  SELECT * FROM p
  WHERE valid AND g.layer = 'bronze' AND g.ext = 'json' AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'VARCHAR'
    AND json_extract_string(body, '$.status') = 'ok' AND json_type(body, '$.articles') = 'ARRAY'
)
SELECT g.feed AS feed, g.topic AS topic, CAST(g.day AS DATE) AS date, 1 AS page, CAST(e.key AS INTEGER) AS pos,
       json_extract_string(e.value, '$.source.id') AS sourceId,
       json_extract_string(e.value, '$.source.name') AS sourceName,
       json_extract_string(e.value, '$.author') AS author,
       json_extract_string(e.value, '$.title') AS title,
       json_extract_string(e.value, '$.description') AS description,
       json_extract_string(e.value, '$.urlToImage') AS urlToImage,
       json_extract_string(e.value, '$.publishedAt') AS publishedAt,
       json_extract_string(e.value, '$.content') AS content
FROM good, json_each(good.body, '$.articles') AS e
WHERE e.type = 'OBJECT' AND json_extract_string(e.value, '$.title') IS NOT NULL
