WITH calendar AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2023-09-02', DATE '2024-02-05', INTERVAL 1 DAY)
), logins AS (
    SELECT user_id, time FROM actions WHERE type_id = 2 AND user_id IS NOT NULL AND time IS NOT NULL
)
SELECT as_of,
       count(DISTINCT user_id) FILTER (time >= as_of - 1) AS active_1,
       count(DISTINCT user_id) FILTER (time >= as_of - 7) AS active_7,
       count(DISTINCT user_id) AS active_30,
       active_1 / nullif(active_30, 0) AS stickiness
FROM calendar LEFT JOIN logins ON time BETWEEN as_of - 30 AND as_of
GROUP BY as_of
