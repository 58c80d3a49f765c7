-- One thread per pair of users, with the figures of all their threads (DuckDB).
WITH sound AS (
    SELECT thread_id, least(uid1, uid2) AS a, greatest(uid1, uid2) AS b,
           CASE WHEN uid1 < uid2 THEN lr1 ELSE lr2 END AS lr_a, CASE WHEN uid1 < uid2 THEN lr2 ELSE lr1 END AS lr_b
    FROM chat_threads
    WHERE uid1 <> uid2 AND uid1 IN (SELECT uid FROM chat_users) AND uid2 IN (SELECT uid FROM chat_users)
),
counted AS (
    SELECT s.a, s.b, count(DISTINCT p.post_id) AS n
    FROM (SELECT DISTINCT a, b, thread_id FROM sound) s JOIN chat_posts p USING (thread_id) GROUP BY ALL
)
SELECT a AS uid1, b AS uid2, min(thread_id) AS thread_id, max(lr_a) AS lr1, max(lr_b) AS lr2, count(*) AS num_threads,
       coalesce(any_value(n), 0) AS num_posts
FROM sound LEFT JOIN counted USING (a, b) GROUP BY a, b
