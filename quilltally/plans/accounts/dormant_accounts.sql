WITH logins AS (
    SELECT user_id, time FROM actions WHERE type_id = 2 AND user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, user_name,
       (SELECT max(time) FROM logins
        WHERE logins.user_id = users.user_id AND time < TIMESTAMP '2024-01-02') AS last_login,
       (SELECT count(*) FROM doc_md WHERE uploader = user_name) AS n_documents,
       (SELECT count(*) FROM doc_md JOIN doc_pages USING (docid)
        WHERE uploader = user_name) AS n_pages
FROM users
WHERE is_active AND created < TIMESTAMP '2024-01-02' AND user_id NOT IN (
    SELECT user_id FROM logins WHERE time BETWEEN TIMESTAMP '2024-01-02' AND TIMESTAMP '2024-02-01'
)
