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
), counted AS (
    SELECT created, image_id AS stored FROM images
    UNION ALL BY NAME
    SELECT created, image_id AS uploaded FROM uploads
    UNION ALL BY NAME
    SELECT created, image_id AS mobile FROM mobile_uploads
)
SELECT created::DATE AS day, count(stored) AS n_images,
       count(uploaded) AS reported_uploads, count(DISTINCT uploaded) AS distinct_uploads,
       count(mobile) AS reported_mobile, count(DISTINCT mobile) AS distinct_mobile
FROM counted
GROUP BY day
