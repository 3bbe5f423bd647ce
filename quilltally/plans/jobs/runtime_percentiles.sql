WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), runs AS (
    SELECT engine, date_trunc('month', started)::DATE AS month, endtime - starttime AS ms
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED' AND started IS NOT NULL AND endtime >= starttime
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY engine, month ORDER BY ms) AS not_longer,
           count(*) OVER (PARTITION BY engine, month) AS n
    FROM runs
)
SELECT engine, month, count(*) AS n_jobs,
       min(ms) FILTER (not_longer * 100 >= n * 50) AS p50_ms,
       min(ms) FILTER (not_longer * 100 >= n * 90) AS p90_ms,
       min(ms) FILTER (not_longer * 100 >= n * 99) AS p99_ms,
       max(ms) AS max_ms, avg(ms) AS mean_ms
FROM ranked
GROUP BY engine, month
