-- Recorded against earned credits of every student (DuckDB).
WITH passed AS (
    SELECT id, course_id, count(DISTINCT (sec_id, semester, year)) AS sections
    FROM enrolments WHERE grade IS NOT NULL AND upper(trim(grade)) <> 'F' GROUP BY ALL
)
SELECT s.id, any_value(s.tot_cred) AS tot_cred, CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS earned_cred,
       CAST(any_value(s.tot_cred) - coalesce(sum(c.credits), 0) AS BIGINT) AS difference,
       CAST(count(*) FILTER (WHERE p.sections > 1) AS BIGINT) AS repeated_passes
FROM students s LEFT JOIN passed p ON p.id = s.id LEFT JOIN courses c ON c.course_id = p.course_id
GROUP BY s.id
