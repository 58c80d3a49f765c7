-- Posts from the other party after each owner's read marker (DuckDB).
WITH p AS (SELECT DISTINCT * FROM chat_posts),
t AS (SELECT DISTINCT * FROM chat_threads),
owners AS (
    SELECT thread_id, uid1 AS owner, lr1 AS marker FROM t
    UNION ALL
    SELECT thread_id, uid2, lr2 FROM t WHERE uid1 <> uid2
),
m AS (
    SELECT o.thread_id, o.owner, mp.ts AS mts, mp.post_id AS mid
    FROM owners o LEFT JOIN p mp ON mp.thread_id = o.thread_id AND mp.post_id = o.marker
)
SELECT m.thread_id, m.owner, CAST(count(p.post_id) AS BIGINT) AS unread
FROM m LEFT JOIN p ON p.thread_id = m.thread_id
    AND p.uid IS DISTINCT FROM m.owner
    AND (m.mid IS NULL
         OR (p.ts IS NOT NULL AND m.mts IS NULL)
         OR (p.ts > m.mts)
         OR (p.ts = m.mts AND p.post_id > m.mid)
         OR (p.ts IS NULL AND m.mts IS NULL AND p.post_id > m.mid))
GROUP BY m.thread_id, m.owner
