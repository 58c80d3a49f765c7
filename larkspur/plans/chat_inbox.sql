-- Every owner's conversation list with last time, message count and inbox position (DuckDB).
WITH p AS (SELECT DISTINCT * FROM chat_posts),
t AS (SELECT DISTINCT * FROM chat_threads),
owners AS (
    SELECT thread_id, uid1 AS owner, uid2 AS uid FROM t
    UNION ALL
    SELECT thread_id, uid2, uid1 FROM t WHERE uid1 <> uid2
),
stats AS (SELECT thread_id, max(ts) AS last_timestamp, count(text) AS num_msgs
          FROM p GROUP BY thread_id)
SELECT o.owner, o.uid, o.thread_id, s.last_timestamp,
       CAST(coalesce(s.num_msgs, 0) AS BIGINT) AS num_msgs,
       row_number() OVER (PARTITION BY o.owner
                          ORDER BY (coalesce(s.num_msgs, 0) > 0) DESC,
                                   s.last_timestamp DESC NULLS FIRST, o.thread_id) AS position
FROM owners o LEFT JOIN stats s ON s.thread_id = o.thread_id
