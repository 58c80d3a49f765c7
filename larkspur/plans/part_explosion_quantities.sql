-- Units of every leaf in one unit of every root that reaches no cycle (DuckDB).
WITH RECURSIVE
w(root, node, depth, mult, bad) AS (
    SELECT DISTINCT pid, pid, 0, CAST(1 AS DOUBLE), false FROM bom_edges
    WHERE pid NOT IN (SELECT spid FROM bom_edges)
    UNION ALL
    SELECT w.root, e.spid, w.depth + 1, sum(w.mult * e.number), bool_or(w.bad OR e.number IS NULL)
    FROM w JOIN bom_edges e ON e.pid = w.node
    WHERE w.depth < 99
    GROUP BY ALL
),
cyclic AS (SELECT DISTINCT root FROM w WHERE depth >= 99)
SELECT root AS root_id, node AS leaf_id,
       CAST(CASE WHEN bool_or(bad) THEN NULL ELSE sum(mult) END AS BIGINT) AS quantity
FROM w
WHERE depth > 0 AND root NOT IN (SELECT root FROM cyclic) AND node NOT IN (SELECT pid FROM bom_edges)
GROUP BY root, node
