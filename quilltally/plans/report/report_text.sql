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
), week_actions AS (
    SELECT * FROM actions WHERE time BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), week_jobs AS (
    SELECT * FROM jobs WHERE started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), week_users AS (
    SELECT * FROM users WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), week_models AS (
    SELECT * FROM htr WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), week_uploads AS (
    SELECT * FROM uploads WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), week_mobile AS (
    SELECT * FROM mobile_uploads
    WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), finished AS (
    SELECT * FROM week_jobs WHERE state = 'FINISHED'
), counters AS (
    SELECT count(*) AS jobs_started,
           count(*) FILTER (type = 'Create Document') AS documents_created,
           count(*) FILTER (type = 'Duplicate Document') AS documents_duplicated,
           count(*) FILTER (type = 'Export Document') AS documents_exported,
           count(*) FILTER (type = 'Delete Document') AS documents_deleted,
           count(*) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS layout_jobs,
           count(*) FILTER (module_name = 'CITlabHtrAppModule') AS htr_jobs,
           count(*) FILTER (module_name = 'KwsModule') AS keyword_searches,
           (SELECT count(DISTINCT user_id) FROM week_actions WHERE type_id = 2) AS active_users,
           (SELECT count(*) FROM week_actions WHERE type_id = 1) AS save_actions,
           (SELECT count(*) FROM week_users WHERE is_active) AS new_users,
           (SELECT count(*) FROM week_uploads) AS image_uploads,
           (SELECT count(*) FROM week_mobile) AS mobile_uploads,
           (SELECT count(*) FROM users) AS total_users,
           (SELECT count(*) FROM users WHERE is_active) AS total_activated_users,
           (SELECT count(*) FROM htr) AS total_models,
           (SELECT count(*) FROM uploads) AS total_images,
           (SELECT count(*) FROM mobile_uploads) AS total_mobile_images
    FROM week_jobs
), figures AS (
    SELECT item, value, NULL AS extra
    FROM (UNPIVOT counters ON COLUMNS(*) INTO NAME item VALUE value)
    UNION ALL
    SELECT 'models_created', count(*), coalesce(sum(nr_of_words), 0) FROM week_models
    UNION ALL
    SELECT engine || '_runtime', coalesce(sum(endtime - starttime), 0), coalesce(sum(total_work), 0)
    FROM engines LEFT JOIN finished USING (job_impl)
    GROUP BY engine
), scores(item, user_name, value, extra) AS (
    SELECT 'top_savers', user_name, count(*), NULL FROM week_actions WHERE type_id = 1 GROUP BY 2
    UNION ALL
    SELECT 'top_uploaders', uploader, count(DISTINCT image_id), NULL FROM week_uploads GROUP BY 2
    UNION ALL
    SELECT 'top_mobile_uploaders', userid, count(DISTINCT image_id), NULL
    FROM week_mobile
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
), layout(position, item, caption, board) AS (
    VALUES (1, 'new_users', 'Accounts registered and activated', NULL),
           (2, 'active_users', 'Users who logged in', NULL),
           (3, 'jobs_started', 'Jobs started', NULL),
           (4, 'documents_created', 'Documents created', NULL),
           (5, 'documents_duplicated', 'Documents duplicated', NULL),
           (6, 'documents_exported', 'Documents exported', NULL),
           (7, 'documents_deleted', 'Documents deleted', NULL),
           (8, 'keyword_searches', 'Keyword searches', NULL),
           (9, 'layout_jobs', 'Layout analyses', NULL),
           (10, 'htr_jobs', 'Handwriting recognition jobs', NULL),
           (11, 'models_created', 'Models trained', NULL),
           (12, 'image_uploads', 'Images uploaded', 'top_uploaders'),
           (13, 'mobile_uploads', 'Images from the mobile client', 'top_mobile_uploaders'),
           (14, 'save_actions', 'Transcriptions saved', 'top_savers'),
           (15, 'training_runtime', 'Training time', 'top_training_runtime'),
           (16, 'htr_runtime', 'Handwriting recognition time', 'top_htr_runtime'),
           (17, 'ocr_runtime', 'Print recognition time', 'top_ocr_runtime'),
           (18, 'layout_runtime', 'Layout analysis time', 'top_layout_runtime'),
           (19, 'total_models', 'Models, all time', NULL),
           (20, 'total_images', 'Images, all time', NULL),
           (21, 'total_mobile_images', 'Images from the mobile client, all time', NULL),
           (22, 'total_users', 'Accounts, all time', NULL),
           (23, 'total_activated_users', 'Activated accounts, all time', NULL)
), printed AS (
    SELECT item, rank, user_name,
           if(item LIKE '%runtime',
              printf('%02d:%02d:%02d', value // 3600000, value // 60000 % 60, value // 1000 % 60),
              value::VARCHAR)
           || CASE WHEN item = 'models_created' THEN ' | Words : ' || extra
                   WHEN regexp_matches(item, '(htr|layout)_runtime') THEN ' | Pages : ' || extra
                   ELSE '' END AS figure
    FROM report
), boards AS (
    SELECT item AS board,
           string_agg(coalesce(user_name, 'null') || ' : ' || figure,
                      chr(10) ORDER BY rank) AS lines
    FROM printed
    GROUP BY item
)
SELECT position, item, 'Weekly report from 2024-01-28' AS subject, caption, figure,
       if(layout.board IS NULL, NULL, coalesce(lines, '')) AS board
FROM layout JOIN printed USING (item) LEFT JOIN boards USING (board)
