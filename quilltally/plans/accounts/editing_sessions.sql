WITH gaps AS (
    SELECT user_id, time, type_id,
           time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time) AS session FROM gaps
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) AS n_actions, count(*) FILTER (type_id = 1) AS saves
FROM numbered
GROUP BY user_id, session
