WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), finished AS (
    SELECT * FROM jobs
    WHERE state = 'FINISHED' AND started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), totals AS (
    SELECT engine, coalesce(sum(endtime - starttime), 0)::BIGINT AS ms,
           coalesce(sum(total_work), 0)::BIGINT AS work_units
    FROM engines LEFT JOIN finished USING (job_impl)
    GROUP BY engine
)
SELECT engine, ms AS runtime_ms, work_units,
       printf('%02d:%02d:%02d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60) AS runtime
FROM totals
