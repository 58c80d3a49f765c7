-- Replies per user and the median seconds they took (DuckDB).
WITH said AS (
    SELECT DISTINCT p.post_id, p.thread_id, p.uid, p.ts
    FROM chat_posts p JOIN chat_threads t ON t.thread_id = p.thread_id AND p.uid IN (t.uid1, t.uid2)
    WHERE p.ts IS NOT NULL
),
pairs AS (
    SELECT uid, ts, lag(uid) OVER w AS before_uid, lag(ts) OVER w AS before_ts
    FROM said WINDOW w AS (PARTITION BY thread_id ORDER BY ts, post_id)
)
SELECT uid, count(*) AS replies, median((epoch_us(ts) - epoch_us(before_ts)) / 1e6) AS median_seconds
FROM pairs WHERE before_uid <> uid GROUP BY uid
