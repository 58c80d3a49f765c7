-- All chat users numbered in binary uid order (DuckDB).
SELECT uid, name, phone, row_number() OVER (ORDER BY uid) AS position FROM chat_users
