-- Student and instructor pairs whose ids match ignoring letter case (DuckDB).
SELECT s.id AS student_id, i.id AS instructor_id, s.name AS student_name,
       i.name AS instructor_name, i.salary
FROM students s JOIN instructors i ON upper(s.id) = upper(i.id)
