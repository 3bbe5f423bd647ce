WITH logins AS (
    SELECT user_id, time FROM actions WHERE type_id = 2 AND user_id IS NOT NULL AND time IS NOT NULL
), visits AS (
    SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS visited FROM logins
), weeks AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 7 DAY))::DATE AS week
    FROM visits
), standing AS (
    SELECT week, user_id,
           bool_or(visited = week) AS this_week,
           bool_or(visited = week - 7) AS last_week,
           bool_or(visited < week) AS earlier
    FROM weeks JOIN visits ON visited <= week
    GROUP BY week, user_id
)
SELECT week,
       count(*) FILTER (this_week) AS active,
       count(*) FILTER (this_week AND NOT earlier) AS first_time,
       count(*) FILTER (this_week AND last_week) AS retained,
       count(*) FILTER (this_week AND earlier AND NOT last_week) AS returned,
       count(*) FILTER (last_week AND NOT this_week) AS lapsed
FROM standing
GROUP BY week
