WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), timed AS (
    SELECT *, endtime - starttime AS ms FROM jobs
)
SELECT jobid, userid, started::DATE AS day, engine,
       coalesce(state = 'FINISHED', false) AS finished,
       ms AS duration_ms,
       printf('%02d:%02d:%02d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60) AS runtime,
       coalesce(contains(useragent, 'Android'), false) AS mobile,
       uploader,
       (SELECT count(*) FROM doc_pages WHERE doc_pages.docid = timed.docid) AS document_pages
FROM timed
LEFT JOIN engines USING (job_impl)
LEFT JOIN session_history USING (session_history_id)
LEFT JOIN doc_md USING (docid)
