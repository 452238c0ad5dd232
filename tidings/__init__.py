"""tidings: news ingestion and headline sentiment as Spark jobs.

The library turns stored news-API replies into clean, partitioned article
tables, ranks and filters articles the way the news API would, scores
headline sentiment, and keeps three storage layers (bronze replies, silver
articles, scored CSV) up to date in batch or with Structured Streaming.

Every public function takes and returns DataFrames (or Columns); nothing
collects article data to the driver.
"""

__all__ = ["schemas"]
