-- People recorded as student and instructor under exactly the same id (DuckDB).
SELECT s.id, s.name AS student_name, s.dept_name AS student_dept, s.tot_cred,
       i.name AS instructor_name, i.dept_name AS instructor_dept, i.salary
FROM students s JOIN instructors i ON s.id = i.id
