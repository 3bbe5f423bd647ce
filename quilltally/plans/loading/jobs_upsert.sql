WITH newest AS (
    SELECT * FROM job_changes
    QUALIFY row_number() OVER (PARTITION BY jobid ORDER BY change_id DESC) = 1
)
SELECT jobid, userid, docid, session_history_id, type, module_name, job_impl, state,
       started, starttime, endtime, total_work, pages
FROM newest
WHERE NOT deleted
UNION ALL BY NAME
SELECT * FROM jobs ANTI JOIN newest USING (jobid)
