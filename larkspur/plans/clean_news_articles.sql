-- Source name, day and status of every article (DuckDB).
WITH named AS (
    SELECT article_id, article_body, nullif(regexp_replace(source_name, '^\s+|\s+$', '', 'g'), '') AS spelling,
           CASE WHEN regexp_full_match(date_published, '\d{4}-\d{2}-\d{2}(T(.|\n)+)?') THEN left(date_published, 10)
                WHEN regexp_full_match(date_published, '\d{2}/\d{2}/\d{4}')
                THEN date_published[7:10] || '-' || date_published[4:5] || '-' || date_published[1:2] END AS day
    FROM news_articles
),
spellings AS (
    SELECT lower(spelling) AS source, spelling,
           row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS place
    FROM named WHERE spelling IS NOT NULL GROUP BY spelling
),
rows AS (
    SELECT n.article_id, n.article_body, s.spelling AS source_name, TRY_CAST(n.day AS DATE) AS published
    FROM named n LEFT JOIN spellings s ON s.source = lower(n.spelling) AND s.place = 1
)
SELECT article_id, source_name, published,
       CASE WHEN article_body IS NULL OR NOT regexp_matches(article_body, '[a-zA-Z]') THEN 'no_text'
            WHEN source_name IS NULL THEN 'no_source'
            WHEN published IS NULL THEN 'no_date'
            WHEN article_id > min(article_id) OVER (PARTITION BY source_name, published, article_body) THEN 'copy'
            ELSE 'accepted' END AS status
FROM rows
