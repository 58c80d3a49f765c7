-- Students whose total credits equal a correlated, grouped count of their enrolments (DuckDB).
SELECT s.id, s.name, s.dept_name, s.tot_cred FROM students s
WHERE s.tot_cred = (SELECT count(*) FROM enrolments e WHERE e.id = s.id GROUP BY e.id)
