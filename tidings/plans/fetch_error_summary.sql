-- Stored replies per feed, day and HTTP status: distinct replies and topics (null counts once) and the arrival span.
WITH r AS (SELECT DISTINCT reply_id, feed, date, http_status, topic, received_at FROM raw_replies)
SELECT feed, date, http_status,
       count(DISTINCT reply_id) AS replies,
       count(DISTINCT topic) + max(CASE WHEN topic IS NULL THEN 1 ELSE 0 END) AS topics,
       make_timestamp(epoch_us(min(received_at))) AS first_received,
       make_timestamp(epoch_us(max(received_at))) AS last_received
FROM r GROUP BY feed, date, http_status
