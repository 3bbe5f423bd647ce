WITH newest AS (
    SELECT * FROM job_changes
    QUALIFY row_number() OVER (PARTITION BY jobid ORDER BY change_id DESC) = 1
)
SELECT jobid, userid, job_impl, state, changed_at AS silent_since
FROM newest
WHERE NOT deleted AND state IN ('WAITING', 'RUNNING')
  AND changed_at < (SELECT max(changed_at) FROM job_changes) - INTERVAL 6 HOUR
