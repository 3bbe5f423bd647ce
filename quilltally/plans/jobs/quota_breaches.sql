WITH metered AS (
    SELECT date_trunc('month', started)::DATE AS month, userid AS user_name, jobid, started,
           sum(endtime - starttime)
               OVER (PARTITION BY date_trunc('month', started), userid ORDER BY started, jobid)
               - 24 * 3600000 AS over_ms
    FROM jobs
    WHERE state = 'FINISHED' AND endtime > starttime AND userid IS NOT NULL AND started IS NOT NULL
      AND job_impl IN ('CITlabHtrJob', 'FinereaderOcrJob', 'CITlabAdvancedLaJobMultiThread',
                       'CITlabHtrTrainingJob', 'CITlabHtrPlusTrainingJob')
)
SELECT month, user_name, arg_min(jobid, over_ms) AS jobid, min(started) AS started,
       count(*) - 1 AS later_jobs, max(over_ms)::BIGINT AS excess_ms
FROM metered
WHERE over_ms > 0
GROUP BY month, user_name
