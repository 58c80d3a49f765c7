-- Article count per first-seven-character date prefix (DuckDB).
SELECT CASE WHEN length(date_published) >= 7 THEN left(date_published, 7) END AS year_month,
       CAST(count(*) AS BIGINT) AS n
FROM news_articles GROUP BY 1
