-- Students whose total credits equal their enrolment count, with the count (DuckDB).
WITH c AS (SELECT id, CAST(count(*) AS BIGINT) AS n FROM enrolments GROUP BY id)
SELECT s.id, s.name, s.dept_name, s.tot_cred, c.n FROM students s JOIN c ON s.id = c.id
WHERE s.tot_cred = c.n
