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
), timed_jobs AS (
    SELECT *, if(state = 'FINISHED', engine, NULL) AS timed, endtime - starttime AS ms
    FROM jobs LEFT JOIN engines USING (job_impl)
)
SELECT as_of, days,
       (SELECT count(DISTINCT user_id) FROM actions
        WHERE type_id = 2 AND time BETWEEN lo AND hi) AS active_users,
       (SELECT count(*) FROM actions WHERE type_id = 1 AND time BETWEEN lo AND hi) AS save_actions,
       (SELECT count(*) FROM users WHERE is_active AND created BETWEEN lo AND hi) AS new_users,
       count(jobid) AS jobs_started,
       count(*) FILTER (type = 'Create Document') AS documents_created,
       count(*) FILTER (type = 'Duplicate Document') AS documents_duplicated,
       count(*) FILTER (type = 'Export Document') AS documents_exported,
       count(*) FILTER (type = 'Delete Document') AS documents_deleted,
       count(*) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS layout_jobs,
       count(*) FILTER (module_name = 'CITlabHtrAppModule') AS htr_jobs,
       count(*) FILTER (module_name = 'KwsModule') AS keyword_searches,
       (SELECT count(*) FROM uploads WHERE created BETWEEN lo AND hi) AS image_uploads,
       (SELECT count(*) FROM mobile_uploads WHERE created BETWEEN lo AND hi) AS mobile_uploads,
       (SELECT count(*) FROM htr WHERE created BETWEEN lo AND hi) AS models,
       (SELECT coalesce(sum(nr_of_words), 0)::BIGINT FROM htr
        WHERE created BETWEEN lo AND hi) AS words,
       coalesce(sum(ms) FILTER (timed = 'htr'), 0)::BIGINT AS htr_ms,
       coalesce(sum(total_work) FILTER (timed = 'htr'), 0)::BIGINT AS htr_work,
       coalesce(sum(ms) FILTER (timed = 'ocr'), 0)::BIGINT AS ocr_ms,
       coalesce(sum(total_work) FILTER (timed = 'ocr'), 0)::BIGINT AS ocr_work,
       coalesce(sum(ms) FILTER (timed = 'layout'), 0)::BIGINT AS layout_ms,
       coalesce(sum(total_work) FILTER (timed = 'layout'), 0)::BIGINT AS layout_work,
       coalesce(sum(ms) FILTER (timed = 'training'), 0)::BIGINT AS training_ms,
       coalesce(sum(total_work) FILTER (timed = 'training'), 0)::BIGINT AS training_work
FROM periods LEFT JOIN timed_jobs ON started BETWEEN lo AND hi
GROUP BY as_of, days, lo, hi
