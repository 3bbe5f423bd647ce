WITH bearers AS (
    SELECT user_name, user_id IN (SELECT user_id FROM users) AS listed
    FROM (SELECT user_id, user_name FROM actions UNION SELECT user_id, user_name FROM users)
    WHERE user_id IS NOT NULL AND user_name IS NOT NULL
), erased_names AS (
    SELECT user_name FROM bearers GROUP BY user_name HAVING NOT bool_or(listed)
), mentions AS (
    SELECT 'actions' AS table_name, user_id, user_name,
           user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS id_erased
    FROM actions
    UNION ALL
    SELECT 'jobs', NULL, userid, false FROM jobs
    UNION ALL
    SELECT 'doc_md', NULL, uploader, false FROM doc_md
)
SELECT table_name, if(id_erased, NULL, user_id) AS user_id,
       if(id_erased OR user_name IN (FROM erased_names), NULL, user_name) AS user_name,
       count(*) AS n_rows
FROM mentions
GROUP BY 1, 2, 3
