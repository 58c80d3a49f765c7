-- Number of courses somebody takes (DuckDB).
SELECT CAST(count(*) AS BIGINT) AS n FROM courses c
WHERE EXISTS (SELECT 1 FROM enrolments e WHERE e.course_id = c.course_id)
