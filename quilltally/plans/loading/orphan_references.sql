WITH links(source, target) AS (
    VALUES ('doc_pages.image_id', 'images'),
           ('doc_pages.docid', 'doc_md'),
           ('jobs.docid', 'doc_md'),
           ('jobs.session_history_id', 'session_history'),
           ('actions.user_id', 'users'),
           ('images.image_id', 'doc_pages')
), checked(source, key, found) AS (
    SELECT 'doc_pages.image_id', image_id,
           image_id IN (SELECT image_id FROM images)
    FROM doc_pages
    UNION ALL
    SELECT 'doc_pages.docid', docid,
           docid IN (SELECT docid FROM doc_md)
    FROM doc_pages
    UNION ALL
    SELECT 'jobs.docid', docid,
           docid IN (SELECT docid FROM doc_md)
    FROM jobs
    UNION ALL
    SELECT 'jobs.session_history_id', session_history_id,
           session_history_id IN (SELECT session_history_id FROM session_history)
    FROM jobs
    UNION ALL
    SELECT 'actions.user_id', user_id,
           user_id IN (SELECT user_id FROM users)
    FROM actions
    UNION ALL
    SELECT 'images.image_id', image_id,
           image_id IN (SELECT image_id FROM doc_pages)
    FROM images
)
SELECT source, target,
       count(checked.source) AS n_rows,
       n_rows - count(key) AS null_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links LEFT JOIN checked USING (source)
GROUP BY source, target
