-- Monthly entity sentiment, its change since the calendar month before, and the rank of the change (DuckDB).
WITH lex AS (
    SELECT DISTINCT file_name, lower(w) AS word
    FROM (SELECT file_name, unnest(regexp_split_to_array(line, '\s+')) AS w
          FROM word_lists WHERE NOT regexp_matches(line, '^\s*;'))
    WHERE w <> ''
),
toks AS (
    SELECT article_id, source_name, year_month, unnest(ws) AS word, unnest(range(len(ws))) AS pos
    FROM (SELECT *, left(date_published, 7) AS year_month,
                 regexp_extract_all(lower(article_body), '[a-z]+') AS ws FROM news_articles)
    WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
sent AS (
    SELECT article_id, pos,
           CASE WHEN word IN (SELECT word FROM lex WHERE file_name = 'positive.txt') THEN 1 ELSE -1 END AS s
    FROM toks WHERE word IN (SELECT word FROM lex WHERE file_name IN ('positive.txt', 'negative.txt'))
),
totals AS (
    SELECT m.source_name, m.word AS entity, m.year_month,
           CAST(sum(coalesce(s.s, 0)) AS BIGINT) AS overall_sentiment, count(*) AS overall_support
    FROM toks m LEFT JOIN sent s ON s.article_id = m.article_id AND abs(s.pos - m.pos) <= 5
    WHERE m.word IN (SELECT word FROM lex WHERE file_name = 'entities.txt')
    GROUP BY ALL HAVING count(*) >= 5
),
changes AS (
    SELECT t.*, p.overall_sentiment AS previous_sentiment, t.overall_sentiment - p.overall_sentiment AS change
    FROM totals t LEFT JOIN totals p
      ON p.source_name IS NOT DISTINCT FROM t.source_name AND p.entity = t.entity
     AND CAST(p.year_month || '-01' AS DATE) + INTERVAL 1 MONTH = CAST(t.year_month || '-01' AS DATE)
)
SELECT *, CASE WHEN change IS NOT NULL THEN
              row_number() OVER (ORDER BY abs(change) DESC NULLS LAST, source_name NULLS FIRST, entity, year_month)
          END AS swing_rank
FROM changes
