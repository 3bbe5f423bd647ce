WITH logins AS (
    SELECT user_id, time FROM actions WHERE type_id = 2 AND user_id IS NOT NULL AND time IS NOT NULL
), members AS (
    SELECT user_id, date_trunc('week', created)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', created)) AS cohort_size
    FROM users
    WHERE is_active AND created IS NOT NULL
)
SELECT cohort_week, ((time::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS retained, retained / cohort_size AS retention
FROM members JOIN logins USING (user_id)
WHERE time >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
