WITH usage AS (
    SELECT date_trunc('month', started)::DATE AS month,
           CASE WHEN useragent IS NULL THEN 'unknown'
                WHEN contains(useragent, 'Android') THEN 'android'
                WHEN contains(useragent, 'iPhone') OR contains(useragent, 'iPad') THEN 'ios'
                WHEN contains(useragent, 'Windows') THEN 'windows'
                WHEN contains(useragent, 'Macintosh') THEN 'mac'
                WHEN contains(useragent, 'Linux') THEN 'linux'
                ELSE 'other' END AS platform,
           count(*) AS n_jobs,
           count(*) FILTER (state = 'FAILED') AS n_failed,
           count(DISTINCT jobs.session_history_id) AS n_sessions,
           count(DISTINCT userid) AS n_owners
    FROM jobs LEFT JOIN session_history USING (session_history_id)
    WHERE started IS NOT NULL
    GROUP BY month, platform
)
SELECT *, n_jobs / sum(n_jobs) OVER (PARTITION BY month) AS job_share FROM usage
