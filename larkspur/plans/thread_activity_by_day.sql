-- Posts, posts with text and distinct senders per thread and UTC day (DuckDB).
SELECT thread_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(text) AS BIGINT) AS with_text, CAST(count(DISTINCT uid) AS BIGINT) AS senders
FROM (SELECT DISTINCT * FROM chat_posts)
WHERE thread_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
