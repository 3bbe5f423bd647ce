WITH days AS (
    SELECT time::DATE AS day FROM actions
    WHERE time::DATE < (SELECT (max(least(time, loaded_at)) - INTERVAL 24 HOUR)::DATE
                        FROM actions WHERE time IS NOT NULL)
    UNION
    SELECT started::DATE FROM jobs
    WHERE started::DATE < (SELECT (max(started) - INTERVAL 24 HOUR)::DATE
                           FROM jobs WHERE started <= localtimestamp)
), of_actions AS (
    SELECT day,
           count(DISTINCT user_id) FILTER (type_id = 2) AS active_users,
           count(*) FILTER (type_id = 1) AS save_actions
    FROM days LEFT JOIN actions ON day = time::DATE
    WHERE day < (SELECT (max(least(time, loaded_at)) - INTERVAL 24 HOUR)::DATE
                 FROM actions WHERE time IS NOT NULL)
    GROUP BY day
), of_jobs AS (
    SELECT day,
           count(jobid) AS jobs_started,
           count(*) FILTER (type = 'Create Document') AS documents_created,
           count(*) FILTER (type = 'Duplicate Document') AS documents_duplicated,
           count(*) FILTER (type = 'Export Document') AS documents_exported,
           count(*) FILTER (type = 'Delete Document') AS documents_deleted,
           count(*) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS layout_jobs,
           count(*) FILTER (module_name = 'CITlabHtrAppModule') AS htr_jobs,
           count(*) FILTER (module_name = 'KwsModule') AS keyword_searches
    FROM days LEFT JOIN jobs ON day = started::DATE
    WHERE day < (SELECT (max(started) - INTERVAL 24 HOUR)::DATE
                 FROM jobs WHERE started <= localtimestamp)
    GROUP BY day
)
FROM of_actions FULL JOIN of_jobs USING (day)
