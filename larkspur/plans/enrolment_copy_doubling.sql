-- Rows after copying enrolments and appending the copy onto itself four times (DuckDB).
SELECT CAST(16 * count(*) AS BIGINT) AS n FROM enrolments
