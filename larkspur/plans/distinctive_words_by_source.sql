-- The 20 words of each source with the highest log-likelihood ratio against the whole corpus (DuckDB).
WITH counts AS (
    SELECT source_name, word, count(*) AS n
    FROM (SELECT source_name, unnest(regexp_extract_all(lower(article_body), '[a-z]+')) AS word FROM news_articles)
    GROUP BY ALL
),
figures AS (
    SELECT *, sum(n) OVER (PARTITION BY word) AS c, sum(n) OVER (PARTITION BY source_name) AS t, sum(n) OVER () AS total
    FROM counts
),
scored AS (
    SELECT source_name, word, n, CAST(t AS DOUBLE) * c / total AS e,
           2 * (n * ln(n / e) + CASE WHEN c > n THEN (c - n) * ln((c - n) / (c - e)) ELSE 0 END) AS score
    FROM figures WHERE n * total > t * c
)
SELECT source_name, word, n, score,
       CAST(row_number() OVER (PARTITION BY source_name ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 20
