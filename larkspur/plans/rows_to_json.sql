-- Every instructors and chat_posts row as a JSON object (DuckDB).
SELECT 'instructors' AS table_name,
       to_json({'id': id, 'name': name, 'dept_name': dept_name,
                'salary': CAST(salary AS VARCHAR)}) AS json
FROM instructors
UNION ALL
SELECT 'chat_posts',
       to_json({'post_id': post_id, 'thread_id': thread_id, 'uid': uid,
                'ts': CAST(ts AT TIME ZONE 'UTC' AS VARCHAR), 'text': text})
FROM chat_posts
