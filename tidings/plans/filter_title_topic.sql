-- Articles whose title has the whole word harbour or port (lower-cased tokens), with the words found.
WITH t AS (
  SELECT article_id,
         list_distinct(list_filter(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'), lambda x: x IN ('harbour', 'port'))) AS m
  FROM news_articles
)
SELECT article_id, list_sort(m) AS matched FROM t WHERE len(m) > 0
