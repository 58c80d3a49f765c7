-- The post table as escaped HTML table rows after a header row (DuckDB).
SELECT true AS is_header,
       '<tr><th>post_id</th><th>thread_id</th><th>uid</th><th>ts</th><th>text</th></tr>' AS html
UNION ALL
SELECT false,
       '<tr><td>' || coalesce(CAST(post_id AS VARCHAR), 'null')
       || '</td><td>' || coalesce(CAST(thread_id AS VARCHAR), 'null')
       || '</td><td>' || coalesce(replace(replace(replace(replace(replace(uid, '&', '&amp;'),
              '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), 'null')
       || '</td><td>' || coalesce(CAST(ts AT TIME ZONE 'UTC' AS VARCHAR), 'null')
       || '</td><td>' || coalesce(replace(replace(replace(replace(replace(text, '&', '&amp;'),
              '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), 'null')
       || '</td></tr>'
FROM chat_posts
