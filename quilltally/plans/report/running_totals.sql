WITH calendar AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2024-01-02', DATE '2024-02-01', INTERVAL 1 DAY)
), uploads AS (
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
SELECT as_of,
       (SELECT count(*) FROM users WHERE created <= as_of) AS total_users,
       (SELECT count(*) FROM users WHERE created <= as_of AND is_active) AS total_activated_users,
       (SELECT count(*) FROM htr WHERE created <= as_of) AS total_models,
       (SELECT count(*) FROM uploads WHERE created <= as_of) AS total_images,
       (SELECT count(*) FROM mobile_uploads WHERE created <= as_of) AS total_mobile_images
FROM calendar
