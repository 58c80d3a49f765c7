-- Up to ten users who share the most contacts with each user and aren't contacts yet (DuckDB).
WITH
links AS (
    SELECT uid1 AS uid, uid2 AS contact FROM chat_threads WHERE uid1 <> uid2
    UNION
    SELECT uid2, uid1 FROM chat_threads WHERE uid1 <> uid2
),
shared AS (
    SELECT a.uid, b.contact AS suggested_uid, count(*) AS common
    FROM links a JOIN links b ON b.uid = a.contact
    WHERE a.uid <> b.contact
      AND a.uid IN (SELECT uid FROM chat_users) AND b.contact IN (SELECT uid FROM chat_users)
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY common DESC, suggested_uid) AS INTEGER) AS rank
    FROM shared ANTI JOIN links ON links.uid = shared.uid AND links.contact = shared.suggested_uid
)
SELECT uid, suggested_uid, common, rank FROM ranked WHERE rank <= 10
