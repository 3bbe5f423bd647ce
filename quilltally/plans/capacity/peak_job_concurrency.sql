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
    SELECT engine, starttime, endtime
    FROM jobs JOIN engines USING (job_impl)
    WHERE endtime > starttime
), instants AS (
    SELECT engine, day, lo AS at_ms FROM engine_days
    UNION
    SELECT engine, day, starttime FROM engine_days JOIN runs USING (engine)
    WHERE starttime >= lo AND starttime < hi
), loads AS (
    SELECT instants.engine, day, at_ms, count(starttime) AS running
    FROM instants
    LEFT JOIN runs ON runs.engine = instants.engine AND starttime <= at_ms AND at_ms < endtime
    GROUP BY ALL
)
SELECT engine, day, running AS peak_jobs, if(running > 0, at_ms, NULL) AS peak_at_ms
FROM loads
QUALIFY row_number() OVER (PARTITION BY engine, day ORDER BY running DESC, at_ms) = 1
