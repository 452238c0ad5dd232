-- Every run that rewrote a slice, with the failed runs and quarantine reasons since the rewrite before.
WITH runs AS (
  SELECT DISTINCT ON (run_id, feed, topic, date) * FROM run_audit
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY feed, topic, date ORDER BY ended_at, run_id) AS k FROM runs
), rewrites AS (
  SELECT *, row_number() OVER s AS write_no, lag(k) OVER s AS k_before, lag(rows_out) OVER s AS rows_before
  FROM placed WHERE status = 'ok' WINDOW s AS (PARTITION BY feed, topic, date ORDER BY k)
), reasons AS (
  SELECT DISTINCT p.feed, p.topic, p.date, p.k, q.reason FROM run_quarantine q JOIN placed p USING (run_id, feed, topic, date)
)
SELECT feed, topic, date, run_id, make_timestamp(epoch_us(ended_at)) AS ended_at, CAST(write_no AS INTEGER) AS write_no, rows_out, rows_before,
       (SELECT count(*) FROM placed p WHERE (p.feed, p.topic, p.date) = (w.feed, w.topic, w.date) AND p.status <> 'ok'
          AND p.k > coalesce(w.k_before, 0) AND p.k < w.k) AS failed_runs,
       coalesce((SELECT list_sort(list(DISTINCT r.reason)) FROM reasons r WHERE (r.feed, r.topic, r.date) = (w.feed, w.topic, w.date)
          AND r.k >= coalesce(w.k_before, 0) AND r.k < w.k), []) AS reasons
FROM rewrites w
