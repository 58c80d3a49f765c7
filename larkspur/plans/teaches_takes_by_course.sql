-- Teaching rows paired with enrolments of the same course, numbered in course order (DuckDB).
-- Within a course, all pairs of one teaching row come before those of the next, a repeated row included.
WITH t AS (
    SELECT *, row_number() OVER (ORDER BY course_id, id NULLS FIRST, sec_id NULLS FIRST, semester NULLS FIRST,
                                          year NULLS FIRST) AS teaching_no
    FROM teaching
)
SELECT t.course_id, t.id AS instructor_id, t.sec_id AS teach_sec_id, t.semester AS teach_semester,
       t.year AS teach_year, e.id AS student_id, e.sec_id, e.semester, e.year, e.grade,
       row_number() OVER (ORDER BY t.course_id, teaching_no, e.id NULLS FIRST, e.sec_id NULLS FIRST,
                                   e.semester NULLS FIRST, e.year NULLS FIRST, e.grade NULLS FIRST) AS position
FROM t JOIN enrolments e ON t.course_id = e.course_id
