WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), calendar AS (
    SELECT generate_series::DATE AS day
    FROM generate_series(DATE '2023-09-01', DATE '2024-02-04', INTERVAL 1 DAY)
), engine_days AS (
    SELECT unnest(['htr', 'ocr', 'layout', 'training']) AS engine, day,
           epoch_ms(day) AS lo, epoch_ms(day + 1) AS hi
    FROM calendar
), runs AS (
    SELECT engine, started, starttime, endtime
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED' AND endtime > starttime
)
SELECT engine, day,
       coalesce(sum(least(endtime, hi) - greatest(starttime, lo))
                FILTER (starttime < hi AND endtime > lo), 0)::BIGINT AS busy_ms,
       count(*) FILTER (starttime < hi AND endtime > lo) AS running_jobs,
       coalesce(sum(endtime - starttime) FILTER (started::DATE = day), 0)::BIGINT AS booked_ms
FROM engine_days LEFT JOIN runs USING (engine)
GROUP BY engine, day
