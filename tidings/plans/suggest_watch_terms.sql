-- Per language and week, the 20 words whose share of headlines rose most and that no active watch entry has.
WITH arts AS (
  SELECT language, url, lower(title) AS title,
         CASE WHEN regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)')
              THEN make_timestamp(epoch_us(try_cast(regexp_replace(publishedAt, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))) END AS ts
  FROM news_articles WHERE language IS NOT NULL AND title IS NOT NULL
), dated AS (
  SELECT language, url, title, CAST(date_trunc('week', ts) AS DATE) AS week FROM arts WHERE ts IS NOT NULL
), weeks AS (
  SELECT language, week, count(DISTINCT url) AS n FROM dated GROUP BY ALL
), words AS (
  SELECT language, week, url, unnest(regexp_extract_all(title, '[\p{L}\p{N}]+')) AS term FROM dated
), counted AS (
  SELECT language, week, term, count(DISTINCT url) AS headlines FROM words GROUP BY ALL
), parts AS (
  SELECT coalesce(language, 'en') AS language, list_transform(string_split(topic, ' OR '), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS ps
  FROM watch_topics WHERE active AND topic IS NOT NULL
), known AS (
  SELECT DISTINCT language, lower(unnest(ps)) AS term FROM parts WHERE list_bool_and(list_transform(ps, lambda p: regexp_full_match(p, '[\p{L}\p{N}]+')))
), rises AS (
  SELECT c.*, w.n, b.n AS n_before, coalesce(p.headlines, 0) AS headlines_before
  FROM counted c JOIN weeks w USING (language, week) JOIN weeks b ON b.language = c.language AND b.week = c.week - 7
  LEFT JOIN counted p ON p.language = c.language AND p.week = c.week - 7 AND p.term = c.term
  ANTI JOIN known k ON k.language = c.language AND k.term = c.term
)
SELECT language, week, CAST(row_number() OVER (PARTITION BY language, week ORDER BY headlines * n_before - headlines_before * n DESC, term) AS INTEGER) AS rank,
       term, headlines, headlines / n AS share, headlines / n - headlines_before / n_before AS rise
FROM rises WHERE headlines * n_before > headlines_before * n QUALIFY rank <= 20
