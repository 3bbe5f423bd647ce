WITH cells(table_name, column_name, cell) AS (
    SELECT 'actions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM actions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'jobs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM jobs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'images', * FROM (SELECT COLUMNS(*)::VARCHAR FROM images)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'doc_pages', * FROM (SELECT COLUMNS(*)::VARCHAR FROM doc_pages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'doc_md', * FROM (SELECT COLUMNS(*)::VARCHAR FROM doc_md)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'session_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM session_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'htr', * FROM (SELECT COLUMNS(*)::VARCHAR FROM htr)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(cells.column_name) AS n_rows,
       n_rows - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell)) FILTER (data_type = 'VARCHAR')::INT AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'actions', 'jobs', 'images', 'doc_pages', 'doc_md', 'session_history', 'htr', 'users'
)
GROUP BY table_name, column_name
