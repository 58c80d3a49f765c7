-- Where each owner's thread view opens: newest post, read marker or oldest post (DuckDB).
WITH p AS (SELECT DISTINCT * FROM chat_posts),
t AS (SELECT DISTINCT * FROM chat_threads),
owners AS (
    SELECT thread_id, uid1 AS owner, lr1 AS marker FROM t
    UNION ALL
    SELECT thread_id, uid2, lr2 FROM t WHERE uid1 <> uid2
),
ranked AS (
    SELECT thread_id, post_id, uid, ts,
           row_number() OVER (PARTITION BY thread_id ORDER BY ts DESC NULLS LAST, post_id DESC) AS h,
           row_number() OVER (PARTITION BY thread_id ORDER BY ts ASC NULLS FIRST, post_id ASC) AS r,
           max(ts) OVER (PARTITION BY thread_id) AS last_ts
    FROM p WHERE thread_id IS NOT NULL
),
stats AS (
    SELECT thread_id, max(post_id) FILTER (WHERE h = 1) AS newest_id,
           max(post_id) FILTER (WHERE r = 1) AS oldest_id
    FROM ranked GROUP BY thread_id
),
wrote AS (SELECT DISTINCT thread_id, uid FROM ranked WHERE ts = last_ts)
SELECT o.thread_id, o.owner,
       CASE WHEN s.thread_id IS NULL OR w.uid IS NOT NULL THEN 'newest'
            WHEN o.marker IS NOT NULL THEN 'marker' ELSE 'oldest' END AS resume_at,
       CASE WHEN s.thread_id IS NULL OR w.uid IS NOT NULL THEN s.newest_id
            WHEN o.marker IS NOT NULL THEN o.marker ELSE s.oldest_id END AS post_id
FROM owners o
LEFT JOIN stats s ON s.thread_id = o.thread_id
LEFT JOIN wrote w ON w.thread_id = o.thread_id AND w.uid = o.owner
