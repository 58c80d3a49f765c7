-- Newest post(s) of every owner's threads with the other party's name (DuckDB).
WITH p AS (SELECT DISTINCT * FROM chat_posts),
t AS (SELECT DISTINCT * FROM chat_threads),
owners AS (
    SELECT thread_id, uid1 AS owner, uid2 AS other FROM t
    UNION ALL
    SELECT thread_id, uid2, uid1 FROM t WHERE uid1 <> uid2
),
latest AS (SELECT thread_id, max(ts) AS ts FROM p GROUP BY thread_id),
newest AS (SELECT p.thread_id, p.ts, p.text FROM p
           JOIN latest l ON p.thread_id = l.thread_id AND p.ts = l.ts)
SELECT DISTINCT o.owner, u.name, n.ts, n.text, o.thread_id
FROM owners o
LEFT JOIN newest n ON n.thread_id = o.thread_id
LEFT JOIN chat_users u ON u.uid = o.other
