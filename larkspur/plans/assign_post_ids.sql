-- New serial post ids in (ts, post_id) order above the current maximum (DuckDB).
WITH p AS (SELECT DISTINCT post_id, ts FROM chat_posts)
SELECT post_id, (SELECT max(post_id) FROM chat_posts)
       + row_number() OVER (ORDER BY ts ASC NULLS FIRST, post_id) AS new_id
FROM p
