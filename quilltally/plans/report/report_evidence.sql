WITH evidence(source_table, row_id, user_name, time, item, value, extra) AS (
    SELECT 'actions', user_id, min(user_name), min(time), 'active_users', 1, NULL
    FROM actions
    WHERE type_id = 2 AND user_id IS NOT NULL
      AND time BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY user_id
    UNION ALL
    SELECT 'actions', user_id, user_name, time, 'save_actions', 1, NULL
    FROM actions
    WHERE type_id = 1
    UNION ALL
    SELECT 'jobs', jobid, userid, started,
           unnest([
               'jobs_started',
               CASE type WHEN 'Create Document' THEN 'documents_created'
                         WHEN 'Duplicate Document' THEN 'documents_duplicated'
                         WHEN 'Export Document' THEN 'documents_exported'
                         WHEN 'Delete Document' THEN 'documents_deleted' END,
               CASE module_name WHEN 'NcsrLaModule' THEN 'layout_jobs'
                                WHEN 'LaModule' THEN 'layout_jobs'
                                WHEN 'CITlabHtrAppModule' THEN 'htr_jobs'
                                WHEN 'KwsModule' THEN 'keyword_searches' END
           ]),
           1, NULL
    FROM jobs
    UNION ALL
    SELECT 'jobs', jobid, userid, started,
           CASE job_impl WHEN 'CITlabHtrJob' THEN 'htr_runtime'
                         WHEN 'FinereaderOcrJob' THEN 'ocr_runtime'
                         WHEN 'CITlabAdvancedLaJobMultiThread' THEN 'layout_runtime'
                         WHEN 'CITlabHtrTrainingJob' THEN 'training_runtime'
                         WHEN 'CITlabHtrPlusTrainingJob' THEN 'training_runtime' END,
           endtime - starttime, total_work
    FROM jobs
    WHERE state = 'FINISHED'
    UNION ALL
    SELECT 'doc_pages', pageid, uploader, created, 'image_uploads', 1, NULL
    FROM doc_pages JOIN images USING (image_id) JOIN doc_md USING (docid)
    UNION ALL
    SELECT 'doc_pages', pageid, uploader, created, 'mobile_uploads', count(*), NULL
    FROM doc_pages
    JOIN images USING (image_id)
    JOIN jobs USING (docid)
    JOIN session_history USING (session_history_id)
    LEFT JOIN doc_md USING (docid)
    WHERE contains(useragent, 'Android')
    GROUP BY pageid, uploader, created
    UNION ALL
    SELECT 'users', user_id, user_name, created, 'new_users', 1, NULL FROM users WHERE is_active
    UNION ALL
    SELECT 'htr', htr_id, NULL, created, 'models_created', 1, nr_of_words FROM htr
)
SELECT * FROM evidence
WHERE item IS NOT NULL AND time BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
