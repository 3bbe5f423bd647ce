SELECT jobid, userid, docid, session_history_id, type, module_name, job_impl, state,
       started, starttime, endtime, total_work, pages
FROM jobs
WHERE started BETWEEN TIMESTAMP '2024-01-02' AND TIMESTAMP '2024-02-01'
