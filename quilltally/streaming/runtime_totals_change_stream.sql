WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), newest AS (
    SELECT * FROM job_changes
    QUALIFY row_number() OVER (PARTITION BY jobid ORDER BY change_id DESC) = 1
)
SELECT started::DATE AS day, engine, count(*) AS n_jobs,
       coalesce(sum(endtime - starttime), 0)::BIGINT AS runtime_ms,
       coalesce(sum(total_work), 0)::BIGINT AS work_units
FROM newest JOIN engines USING (job_impl)
WHERE NOT deleted AND state = 'FINISHED' AND started IS NOT NULL
GROUP BY day, engine
