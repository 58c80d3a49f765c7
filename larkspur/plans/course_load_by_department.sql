-- Enrolments, distinct students and credits of distinct sections per department and term (DuckDB).
WITH taken AS (
    SELECT c.dept_name, e.year, e.semester, count(*) AS enrolments, count(DISTINCT e.id) AS students
    FROM enrolments e LEFT JOIN courses c USING (course_id) GROUP BY ALL
),
sections AS (
    SELECT course_id, sec_id, semester, year FROM enrolments
    UNION SELECT course_id, sec_id, semester, year FROM teaching
),
taught AS (
    SELECT c.dept_name, s.year, s.semester, coalesce(sum(c.credits), 0) AS credits
    FROM sections s LEFT JOIN courses c USING (course_id) GROUP BY ALL
)
SELECT taught.dept_name, taught.year, taught.semester,
       CAST(coalesce(enrolments, 0) AS BIGINT) AS enrolments, CAST(coalesce(students, 0) AS BIGINT) AS students,
       CAST(credits AS BIGINT) AS credits_taught
FROM taught LEFT JOIN taken
  ON taught.dept_name IS NOT DISTINCT FROM taken.dept_name AND taught.year = taken.year
 AND taught.semester = taken.semester
