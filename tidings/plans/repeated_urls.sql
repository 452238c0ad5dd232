-- Urls indexed under more than one article id: copies, crawl span and popularity range.
SELECT url, count(*) AS copies, make_timestamp(epoch_us(min(crawled_at))) AS first_crawled,
       make_timestamp(epoch_us(max(crawled_at))) AS last_crawled, min(popularity) AS popularity_min, max(popularity) AS popularity_max
FROM news_articles GROUP BY url HAVING count(*) > 1
