SELECT ['month_impl', 'month', 'impl', 'all'][grouping(month, job_impl) + 1] AS level,
       month, job_impl, count(*) AS n_jobs,
       count(*) FILTER (state = 'FINISHED') AS n_finished,
       count(*) FILTER (state = 'FAILED') AS n_failed,
       count(DISTINCT userid) AS n_owners,
       coalesce(sum(endtime - starttime) FILTER (state = 'FINISHED'), 0)::BIGINT AS finished_ms,
       n_failed / nullif(n_finished + n_failed, 0) AS failure_rate
FROM (SELECT *, date_trunc('month', started)::DATE AS month FROM jobs)
GROUP BY CUBE (month, job_impl)
HAVING count(*) > 0
