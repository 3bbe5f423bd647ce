WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), runs AS (
    SELECT engine, date_trunc('month', started)::DATE AS month,
           endtime - starttime AS ms, total_work
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED' AND started IS NOT NULL AND total_work > 0 AND endtime > starttime
)
SELECT engine, month, count(*) AS n_jobs,
       if(count(DISTINCT total_work) > 1, regr_slope(ms, total_work), NULL) AS ms_per_page,
       if(count(DISTINCT total_work) > 1, regr_intercept(ms, total_work), NULL) AS startup_ms,
       if(count(DISTINCT total_work) > 1 AND count(DISTINCT ms) > 1,
          corr(ms, total_work) ** 2, NULL) AS r_squared
FROM runs
GROUP BY engine, month
