-- File path of every stored slice in the bronze, silver and scored layers.
WITH s AS (SELECT DISTINCT feed, topic, date FROM raw_replies WHERE feed IS NOT NULL AND topic IS NOT NULL)
SELECT feed, topic, date,
       'bronze/' || feed || '/' || topic || '/' || strftime(date, '%Y-%m-%d') || '/Results_' || topic || '_' || strftime(date, '%Y-%m-%d') || '.json' AS bronze_path,
       'silver/' || feed || '/' || topic || '/' || strftime(date, '%Y-%m-%d') || '/Results_' || topic || '_' || strftime(date, '%Y-%m-%d') || '.parquet' AS silver_path,
       'scored/' || feed || '/' || topic || '/' || strftime(date, '%Y-%m-%d') || '/Results_' || topic || '_' || strftime(date, '%Y-%m-%d') || '.csv' AS scored_path
FROM s
