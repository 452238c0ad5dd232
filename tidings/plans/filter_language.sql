-- Articles whose language code is exactly 'en'.
SELECT article_id FROM news_articles WHERE language = 'en'
