SELECT count(DISTINCT user_id) FILTER (type_id = 2) AS active_users,
       count(*) FILTER (type_id = 1) AS save_actions,
       (SELECT count(*) FILTER (is_active)
        FROM users
        WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28') AS new_users
FROM actions
WHERE time BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
