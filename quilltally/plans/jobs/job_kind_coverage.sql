WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
)
SELECT type, module_name, job_impl,
       coalesce(
           type IN ('Create Document', 'Duplicate Document', 'Export Document', 'Delete Document')
           OR module_name IN ('NcsrLaModule', 'LaModule', 'CITlabHtrAppModule', 'KwsModule'),
           false) AS counted,
       engine IS NOT NULL AS timed,
       count(*) AS n_jobs,
       coalesce(sum(endtime - starttime) FILTER (state = 'FINISHED'), 0)::BIGINT AS finished_ms,
       min(started) AS first_started, max(started) AS last_started
FROM jobs LEFT JOIN engines USING (job_impl)
GROUP BY ALL
