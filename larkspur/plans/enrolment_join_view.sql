-- Enrolments joined with their students (DuckDB).
SELECT e.id, e.course_id, e.sec_id, e.semester, e.year, e.grade, s.name, s.dept_name, s.tot_cred
FROM enrolments e JOIN students s ON e.id = s.id
