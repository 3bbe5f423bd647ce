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
SELECT count(*) AS total_users,
       count(*) FILTER (is_active) AS total_activated_users,
       (SELECT count(*) FROM htr) AS total_models,
       (SELECT count(*) FROM uploads) AS total_images,
       (SELECT count(*) FROM mobile_uploads) AS total_mobile_images
FROM users
