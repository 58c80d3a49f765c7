-- Rows breaking each declared key, reference, check and length rule (DuckDB).
SELECT 'students' AS table_name, 'pk(id)' AS rule, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, count(*) AS n FROM students GROUP BY id)
UNION ALL
SELECT 'instructors' AS table_name, 'pk(id)' AS rule, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, count(*) AS n FROM instructors GROUP BY id)
UNION ALL
SELECT 'bom_parts' AS table_name, 'pk(id)' AS rule, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, count(*) AS n FROM bom_parts GROUP BY id)
UNION ALL
SELECT 'courses' AS table_name, 'pk(course_id)' AS rule, CAST(coalesce(sum(CASE WHEN course_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT course_id, count(*) AS n FROM courses GROUP BY course_id)
UNION ALL
SELECT 'chat_users' AS table_name, 'pk(uid)' AS rule, CAST(coalesce(sum(CASE WHEN uid IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT uid, count(*) AS n FROM chat_users GROUP BY uid)
UNION ALL
SELECT 'chat_posts' AS table_name, 'pk(post_id)' AS rule, CAST(coalesce(sum(CASE WHEN post_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT post_id, count(*) AS n FROM chat_posts GROUP BY post_id)
UNION ALL
SELECT 'chat_threads' AS table_name, 'pk(uid1,uid2)' AS rule, CAST(coalesce(sum(CASE WHEN uid1 IS NULL OR uid2 IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT uid1, uid2, count(*) AS n FROM chat_threads GROUP BY uid1, uid2)
UNION ALL
SELECT 'enrolments' AS table_name, 'pk(id,course_id,sec_id,semester,year)' AS rule, CAST(coalesce(sum(CASE WHEN id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR year IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, course_id, sec_id, semester, year, count(*) AS n FROM enrolments GROUP BY id, course_id, sec_id, semester, year)
UNION ALL
SELECT 'teaching' AS table_name, 'pk(id,course_id,sec_id,semester,year)' AS rule, CAST(coalesce(sum(CASE WHEN id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR year IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, course_id, sec_id, semester, year, count(*) AS n FROM teaching GROUP BY id, course_id, sec_id, semester, year)
UNION ALL
SELECT 'chat_threads', 'unique(thread_id)', CAST(coalesce(sum(CASE WHEN thread_id IS NOT NULL AND n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT thread_id, count(*) AS n FROM chat_threads GROUP BY thread_id)
UNION ALL
SELECT 'enrolments', 'fk(id)', CAST(count(*) AS BIGINT) FROM enrolments c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.id = c.id)
UNION ALL
SELECT 'enrolments', 'fk(course_id)', CAST(count(*) AS BIGINT) FROM enrolments c
WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'teaching', 'fk(id)', CAST(count(*) AS BIGINT) FROM teaching c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instructors p WHERE p.id = c.id)
UNION ALL
SELECT 'teaching', 'fk(course_id)', CAST(count(*) AS BIGINT) FROM teaching c
WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'bom_edges', 'fk(pid)', CAST(count(*) AS BIGINT) FROM bom_edges c
WHERE c.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bom_parts p WHERE p.id = c.pid)
UNION ALL
SELECT 'bom_edges', 'fk(spid)', CAST(count(*) AS BIGINT) FROM bom_edges c
WHERE c.spid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bom_parts p WHERE p.id = c.spid)
UNION ALL
SELECT 'chat_threads', 'fk(uid1)', CAST(count(*) AS BIGINT) FROM chat_threads c
WHERE c.uid1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chat_users p WHERE p.uid = c.uid1)
UNION ALL
SELECT 'chat_threads', 'fk(uid2)', CAST(count(*) AS BIGINT) FROM chat_threads c
WHERE c.uid2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chat_users p WHERE p.uid = c.uid2)
UNION ALL
SELECT 'chat_posts', 'fk(uid)', CAST(count(*) AS BIGINT) FROM chat_posts c
WHERE c.uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chat_users p WHERE p.uid = c.uid)
UNION ALL
SELECT 'chat_posts', 'fk(thread_id)', CAST(count(*) AS BIGINT) FROM chat_posts c
WHERE c.thread_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chat_threads p WHERE p.thread_id = c.thread_id)
UNION ALL
SELECT 'chat_threads', 'check(uid1<uid2)', CAST(count(*) FILTER (WHERE NOT (uid1 < uid2)) AS BIGINT) FROM chat_threads
UNION ALL
SELECT 'chat_users', 'len(uid)<=10', CAST(count(*) FILTER (WHERE length(uid) > 10) AS BIGINT) FROM chat_users
UNION ALL
SELECT 'chat_users', 'len(name)<=20', CAST(count(*) FILTER (WHERE length(name) > 20) AS BIGINT) FROM chat_users
UNION ALL
SELECT 'chat_users', 'len(phone)<=10', CAST(count(*) FILTER (WHERE length(phone) > 10) AS BIGINT) FROM chat_users
UNION ALL
SELECT 'chat_posts', 'len(text)<=256', CAST(count(*) FILTER (WHERE length(text) > 256) AS BIGINT) FROM chat_posts
