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
), day_actions AS (
    SELECT * FROM actions WHERE time BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
        AND loaded_at <= TIMESTAMP '2024-02-01'
), day_jobs AS (
    SELECT * FROM jobs WHERE started BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
), day_users AS (
    SELECT * FROM users WHERE created BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
), day_models AS (
    SELECT * FROM htr WHERE created BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
), day_uploads AS (
    SELECT * FROM uploads WHERE created BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
), day_mobile AS (
    SELECT * FROM mobile_uploads
    WHERE created BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-02-01'
), finished AS (
    SELECT * FROM day_jobs WHERE state = 'FINISHED'
), counters AS (
    SELECT count(*) AS jobs_started,
           count(*) FILTER (type = 'Create Document') AS documents_created,
           count(*) FILTER (type = 'Duplicate Document') AS documents_duplicated,
           count(*) FILTER (type = 'Export Document') AS documents_exported,
           count(*) FILTER (type = 'Delete Document') AS documents_deleted,
           count(*) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS layout_jobs,
           count(*) FILTER (module_name = 'CITlabHtrAppModule') AS htr_jobs,
           count(*) FILTER (module_name = 'KwsModule') AS keyword_searches,
           (SELECT count(DISTINCT user_id) FROM day_actions WHERE type_id = 2) AS active_users,
           (SELECT count(*) FROM day_actions WHERE type_id = 1) AS save_actions,
           (SELECT count(*) FROM day_users WHERE is_active) AS new_users,
           (SELECT count(*) FROM day_uploads) AS image_uploads,
           (SELECT count(*) FROM day_mobile) AS mobile_uploads,
           (SELECT count(*) FROM users
            WHERE created <= TIMESTAMP '2024-02-01') AS total_users,
           (SELECT count(*) FROM users
            WHERE created <= TIMESTAMP '2024-02-01' AND is_active) AS total_activated_users,
           (SELECT count(*) FROM htr
            WHERE created <= TIMESTAMP '2024-02-01') AS total_models,
           (SELECT count(*) FROM uploads
            WHERE created <= TIMESTAMP '2024-02-01') AS total_images,
           (SELECT count(*) FROM mobile_uploads
            WHERE created <= TIMESTAMP '2024-02-01') AS total_mobile_images
    FROM day_jobs
), figures AS (
    SELECT item, value, NULL AS extra
    FROM (UNPIVOT counters ON COLUMNS(*) INTO NAME item VALUE value)
    UNION ALL
    SELECT 'models_created', count(*), coalesce(sum(nr_of_words), 0) FROM day_models
    UNION ALL
    SELECT engine || '_runtime', coalesce(sum(endtime - starttime), 0), coalesce(sum(total_work), 0)
    FROM engines LEFT JOIN finished USING (job_impl)
    GROUP BY engine
), scores(item, user_name, value, extra) AS (
    SELECT 'top_savers', user_name, count(*), NULL FROM day_actions WHERE type_id = 1 GROUP BY 2
    UNION ALL
    SELECT 'top_uploaders', uploader, count(DISTINCT image_id), NULL FROM day_uploads GROUP BY 2
    UNION ALL
    SELECT 'top_mobile_uploaders', userid, count(DISTINCT image_id), NULL
    FROM day_mobile
    GROUP BY 2
    UNION ALL
    SELECT 'top_' || engine || '_runtime', userid,
           coalesce(sum(endtime - starttime), 0), coalesce(sum(total_work), 0)
    FROM finished JOIN engines USING (job_impl)
    GROUP BY engine, userid
), report AS (
    SELECT item,
           row_number() OVER (PARTITION BY item ORDER BY value DESC, user_name NULLS LAST) AS rank,
           user_name, value::BIGINT AS value, extra::BIGINT AS extra
    FROM scores
    QUALIFY rank <= if(item IN ('top_htr_runtime', 'top_ocr_runtime', 'top_layout_runtime'), 5, 6)
    UNION ALL
    SELECT item, 0, NULL, value::BIGINT, extra::BIGINT FROM figures
)
SELECT DATE '2024-02-01' AS as_of, 1 AS days, item, rank::INT AS rank, user_name, value, extra
FROM report
