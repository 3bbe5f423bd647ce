WITH calendar AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2024-01-02', DATE '2024-02-01', INTERVAL 1 DAY)
)
SELECT as_of,
       count(DISTINCT user_id) FILTER (type_id = 2 AND loaded_at <= as_of) AS first_active_users,
       count(*) FILTER (type_id = 1 AND loaded_at <= as_of) AS first_save_actions,
       count(DISTINCT user_id) FILTER (type_id = 2) AS active_users,
       count(*) FILTER (type_id = 1) AS save_actions,
       active_users <> first_active_users OR save_actions <> first_save_actions AS restated
FROM calendar LEFT JOIN actions ON time BETWEEN as_of - 1 AND as_of
GROUP BY as_of
