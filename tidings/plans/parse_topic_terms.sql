-- Distinct lower-cased words of every topic whose ' OR '-separated parts are each one token.
WITH parts AS (
  SELECT watch_id, list_transform(string_split(topic, ' OR '), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS ps
  FROM watch_topics WHERE topic IS NOT NULL
), ok AS (
  SELECT watch_id, ps FROM parts WHERE list_bool_and(list_transform(ps, lambda p: regexp_full_match(p, '[\p{L}\p{N}]+')))
)
SELECT DISTINCT watch_id, lower(unnest(ps)) AS term FROM ok
