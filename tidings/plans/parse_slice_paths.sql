-- Layer, feed, topic, day and extension of every archive path, or nulls and valid = false.
WITH m AS (
  SELECT *, regexp_matches(blob_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$') AS shaped,
         regexp_extract(blob_path, '^([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)$', ['layer', 'feed', 'topic', 'day', 'topic2', 'day2', 'ext']) AS g
  FROM archive_blobs
), p AS (
  SELECT *, coalesce(shaped AND g.topic = g.topic2 AND g.day = g.day2 AND try_cast(g.day AS DATE) IS NOT NULL, false) AS valid FROM m
)
SELECT blob_path,
       CASE WHEN valid THEN g.layer END AS layer, CASE WHEN valid THEN g.feed END AS feed,
       CASE WHEN valid THEN g.topic END AS topic, CASE WHEN valid THEN CAST(g.day AS DATE) END AS date,
       CASE WHEN valid THEN g.ext END AS ext, valid
FROM p
