WITH calendar AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2024-01-02', DATE '2024-02-01', INTERVAL 1 DAY)
), periods AS (
    SELECT as_of, days, (as_of - days)::TIMESTAMP AS lo, as_of::TIMESTAMP AS hi
    FROM (SELECT as_of, unnest([1, 7, 30]) AS days FROM calendar)
    WHERE days = 1 OR (days = 7 AND isodow(as_of) = 7) OR (days = 30 AND day(as_of) = 1)
), engines(job_impl, engine) AS (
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
), scores(as_of, days, board, user_name, value, work_units) AS (
    SELECT as_of, days, 'savers', user_name, count(*), NULL
    FROM periods JOIN actions ON time BETWEEN lo AND hi
    WHERE type_id = 1
    GROUP BY ALL
    UNION ALL
    SELECT as_of, days, 'uploaders', uploader, count(DISTINCT image_id), NULL
    FROM periods JOIN uploads ON created BETWEEN lo AND hi
    GROUP BY ALL
    UNION ALL
    SELECT as_of, days, 'mobile_uploaders', userid, count(DISTINCT image_id), NULL
    FROM periods JOIN mobile_uploads ON created BETWEEN lo AND hi
    GROUP BY ALL
    UNION ALL
    SELECT as_of, days, engine, userid,
           coalesce(sum(endtime - starttime), 0)::BIGINT, coalesce(sum(total_work), 0)::BIGINT
    FROM periods JOIN jobs ON started BETWEEN lo AND hi JOIN engines USING (job_impl)
    WHERE state = 'FINISHED'
    GROUP BY ALL
)
SELECT as_of, days, board, row_number() OVER ranking::INT AS rank, user_name, value, work_units
FROM scores
WINDOW ranking AS (PARTITION BY as_of, days, board ORDER BY value DESC, user_name NULLS LAST)
QUALIFY rank <= if(board IN ('htr', 'ocr', 'layout'), 5, 6)
