-- Parts that reach themselves, with the smallest id and the size of their loop (DuckDB).
WITH RECURSIVE reach(a, b) AS (
    SELECT pid, spid FROM bom_edges
    UNION
    SELECT r.a, e.spid FROM reach r JOIN bom_edges e ON e.pid = r.b
)
SELECT x.a AS id, min(x.b) AS loop_id, count(*) AS loop_size
FROM reach x JOIN reach y ON y.a = x.b AND y.b = x.a
GROUP BY x.a
