WITH uploads AS (
    SELECT image_id, created, uploader
    FROM images JOIN doc_pages USING (image_id) JOIN doc_md USING (docid)
), mobile_uploads AS (
    SELECT image_id, created, userid
    FROM images
    JOIN doc_pages USING (image_id)
    JOIN jobs USING (docid)
    JOIN session_history USING (session_history_id)
    WHERE contains(useragent, 'Android')
)
SELECT (SELECT count(*) FROM uploads
        WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28') AS image_uploads,
       (SELECT count(*) FROM mobile_uploads
        WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28') AS mobile_uploads
