-- Enrolments of known courses with the course title (DuckDB).
SELECT e.id, e.course_id, c.title, e.sec_id, e.semester, e.year, e.grade
FROM enrolments e JOIN courses c ON e.course_id = c.course_id
