WITH hours AS (
    SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168)
), activity AS (
    SELECT time, user_id, type_id FROM actions
    UNION ALL BY NAME
    SELECT started AS time, jobid FROM jobs
    UNION ALL BY NAME
    SELECT created AS time, image_id FROM images
)
SELECT weekday, hour,
       count(*) FILTER (type_id = 2) AS logins, count(*) FILTER (type_id = 1) AS saves,
       count(DISTINCT user_id) AS n_users, count(jobid) AS n_jobs, count(image_id) AS n_images
FROM hours LEFT JOIN activity ON isodow(time) = weekday AND hour(time) = hour
GROUP BY weekday, hour
