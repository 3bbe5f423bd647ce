WITH mobile_uploads AS (
    SELECT image_id, created, userid
    FROM images
    JOIN doc_pages USING (image_id)
    JOIN jobs USING (docid)
    JOIN session_history USING (session_history_id)
    WHERE contains(useragent, 'Android')
), scores AS (
    SELECT userid AS user_name, count(DISTINCT image_id) AS n
    FROM mobile_uploads
    WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY userid
)
SELECT row_number() OVER (ORDER BY n DESC, user_name NULLS LAST)::INT AS rank, user_name, n
FROM scores
QUALIFY rank <= 6
