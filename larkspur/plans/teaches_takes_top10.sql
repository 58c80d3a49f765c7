-- First ten teaching-enrolment pairs in full column order (DuckDB).
WITH p AS (
    SELECT t.course_id, t.id AS instructor_id, t.sec_id AS teach_sec_id,
           t.semester AS teach_semester, t.year AS teach_year, e.id AS student_id,
           e.sec_id, e.semester, e.year, e.grade
    FROM teaching t JOIN enrolments e ON t.course_id = e.course_id
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY course_id NULLS FIRST, instructor_id NULLS FIRST,
        teach_sec_id NULLS FIRST, teach_semester NULLS FIRST, teach_year NULLS FIRST,
        student_id NULLS FIRST, sec_id NULLS FIRST, semester NULLS FIRST, year NULLS FIRST,
        grade NULLS FIRST) AS INTEGER) AS position, *
    FROM p
)
SELECT * FROM r WHERE position <= 10
