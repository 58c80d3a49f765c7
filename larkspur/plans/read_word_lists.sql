-- Clean entity, positive and negative word sets (DuckDB).
SELECT DISTINCT CASE file_name WHEN 'entities.txt' THEN 'entity'
                               WHEN 'positive.txt' THEN 'positive'
                               WHEN 'negative.txt' THEN 'negative' END AS list,
       lower(w) AS word
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '\s+')) AS w
      FROM word_lists WHERE NOT regexp_matches(line, '^\s*;'))
WHERE w <> ''
