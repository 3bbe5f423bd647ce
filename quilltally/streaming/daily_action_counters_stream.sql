SELECT time::DATE AS day,
       count(DISTINCT user_id) FILTER (type_id = 2) AS active_users,
       count(*) FILTER (type_id = 1) AS save_actions
FROM actions
WHERE time IS NOT NULL
GROUP BY day
