-- Exact profile of every column of every table, values compared as text (DuckDB).
WITH cells AS (
    SELECT 'news_articles' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(article_id AS VARCHAR) AS article_id, CAST(source_name AS VARCHAR) AS source_name, CAST(date_published AS VARCHAR) AS date_published, CAST(article_body AS VARCHAR) AS article_body FROM news_articles)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'word_lists' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(file_name AS VARCHAR) AS file_name, CAST(line_no AS VARCHAR) AS line_no, CAST(line AS VARCHAR) AS line FROM word_lists)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'bom_parts' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(cost AS VARCHAR) AS cost FROM bom_parts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'bom_edges' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(pid AS VARCHAR) AS pid, CAST(spid AS VARCHAR) AS spid, CAST(number AS VARCHAR) AS number FROM bom_edges)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'students' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(name AS VARCHAR) AS name, CAST(dept_name AS VARCHAR) AS dept_name, CAST(tot_cred AS VARCHAR) AS tot_cred FROM students)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'instructors' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(name AS VARCHAR) AS name, CAST(dept_name AS VARCHAR) AS dept_name, CAST(salary AS VARCHAR) AS salary FROM instructors)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'courses' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(course_id AS VARCHAR) AS course_id, CAST(title AS VARCHAR) AS title, CAST(dept_name AS VARCHAR) AS dept_name, CAST(credits AS VARCHAR) AS credits FROM courses)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'enrolments' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(course_id AS VARCHAR) AS course_id, CAST(sec_id AS VARCHAR) AS sec_id, CAST(semester AS VARCHAR) AS semester, CAST(year AS VARCHAR) AS year, CAST(grade AS VARCHAR) AS grade FROM enrolments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'teaching' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(course_id AS VARCHAR) AS course_id, CAST(sec_id AS VARCHAR) AS sec_id, CAST(semester AS VARCHAR) AS semester, CAST(year AS VARCHAR) AS year FROM teaching)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'chat_users' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(uid AS VARCHAR) AS uid, CAST(name AS VARCHAR) AS name, CAST(phone AS VARCHAR) AS phone FROM chat_users)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'chat_threads' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(uid1 AS VARCHAR) AS uid1, CAST(uid2 AS VARCHAR) AS uid2, CAST(thread_id AS VARCHAR) AS thread_id, CAST(lr1 AS VARCHAR) AS lr1, CAST(lr2 AS VARCHAR) AS lr2 FROM chat_threads)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'chat_posts' AS table_name, column_name, value FROM (
        FROM (SELECT CAST(post_id AS VARCHAR) AS post_id, CAST(thread_id AS VARCHAR) AS thread_id, CAST(uid AS VARCHAR) AS uid, CAST(ts AT TIME ZONE 'UTC' AS VARCHAR) AS ts, CAST(text AS VARCHAR) AS text FROM chat_posts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
),
pv AS (SELECT table_name, column_name, value, count(*) AS cnt FROM cells GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                                 ORDER BY (value IS NULL), cnt DESC, value) AS r
    FROM pv
)
SELECT table_name, column_name,
       CAST(coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0) AS DOUBLE) / sum(cnt) AS null_frac,
       CAST(count(value) AS BIGINT) AS n_distinct,
       max(value) FILTER (WHERE r = 1) AS most_common,
       CAST(coalesce(max(cnt) FILTER (WHERE r = 1 AND value IS NOT NULL), 0) AS DOUBLE) / sum(cnt)
           AS most_common_freq
FROM ranked GROUP BY table_name, column_name
