WITH accepted AS (
    SELECT request_id, launched_at::DATE AS as_of, try_cast(days_arg AS INT) AS days
    FROM report_requests
    WHERE launched_at IS NOT NULL
      AND regexp_full_match(days_arg, '[+]?[0-9]+')
      AND try_cast(days_arg AS INT) BETWEEN 1 AND 36500
)
SELECT request_id, 'ok' AS status, as_of, days,
       CASE days WHEN 1 THEN 'Daily' WHEN 7 THEN 'Weekly' WHEN 30 THEN 'Monthly'
            ELSE '' END AS label,
       (as_of - days)::TIMESTAMP AS window_start,
       (SELECT count(DISTINCT user_id) FROM actions
        WHERE type_id = 2 AND time BETWEEN as_of - days AND as_of) AS active_users,
       (SELECT count(*) FROM actions
        WHERE type_id = 1 AND time BETWEEN as_of - days AND as_of) AS save_actions,
       (SELECT count(*) FROM jobs WHERE started BETWEEN as_of - days AND as_of) AS jobs_started
FROM accepted
UNION ALL BY NAME
SELECT request_id, 'rejected' AS status FROM report_requests ANTI JOIN accepted USING (request_id)
