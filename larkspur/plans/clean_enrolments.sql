-- One row per enrolment key with its cleaned grade and status (DuckDB).
WITH cleaned AS (
    SELECT id, course_id, sec_id, semester, year, nullif(upper(regexp_replace(grade, '^\s+|\s+$', '', 'g')), '') AS g
    FROM enrolments
),
keys AS (
    SELECT id, course_id, sec_id, semester, year, count(DISTINCT g) AS grades, min(g) AS g
    FROM cleaned GROUP BY ALL
)
SELECT id, course_id, sec_id, semester, year, CASE WHEN grades = 1 THEN g END AS grade,
       CASE WHEN id NOT IN (SELECT id FROM students) THEN 'unknown_student'
            WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_course'
            WHEN grades > 1 THEN 'conflict' ELSE 'accepted' END AS status
FROM keys
