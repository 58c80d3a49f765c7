-- Word frequency over all article bodies (DuckDB).
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(lower(article_body), '[a-z]+')) AS word FROM news_articles)
GROUP BY word
