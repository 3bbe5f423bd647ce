WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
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
), usage AS (
    SELECT user_name, time, 1 AS save FROM actions WHERE type_id = 1
    UNION ALL BY NAME
    SELECT uploader AS user_name, created AS time, image_id FROM uploads
    UNION ALL BY NAME
    SELECT userid AS user_name, created AS time, image_id AS mobile_image_id FROM mobile_uploads
    UNION ALL BY NAME
    SELECT userid AS user_name, started AS time, engine, endtime - starttime AS ms
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED'
)
SELECT user_name, count(save) AS saves,
       count(DISTINCT image_id) AS images,
       count(DISTINCT mobile_image_id) AS mobile_images,
       coalesce(sum(ms) FILTER (engine = 'htr'), 0)::BIGINT AS htr_ms,
       coalesce(sum(ms) FILTER (engine = 'ocr'), 0)::BIGINT AS ocr_ms,
       coalesce(sum(ms) FILTER (engine = 'layout'), 0)::BIGINT AS layout_ms,
       coalesce(sum(ms) FILTER (engine = 'training'), 0)::BIGINT AS training_ms
FROM usage
WHERE time BETWEEN TIMESTAMP '2024-01-02' AND TIMESTAMP '2024-02-01'
GROUP BY user_name
