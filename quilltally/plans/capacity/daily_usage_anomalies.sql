WITH calendar AS (
    SELECT generate_series::DATE AS day
    FROM generate_series(DATE '2023-09-01', DATE '2024-02-04', INTERVAL 1 DAY)
), activity(metric, day) AS (
    SELECT CASE type_id WHEN 1 THEN 'saves' WHEN 2 THEN 'logins' END, time::DATE FROM actions
    UNION ALL
    SELECT 'jobs', started::DATE FROM jobs
    UNION ALL
    SELECT 'images', created::DATE FROM images
), counts AS (
    SELECT metric, day, count(activity.day) AS n
    FROM (SELECT unnest(['logins', 'saves', 'jobs', 'images']) AS metric, day FROM calendar)
    LEFT JOIN activity USING (metric, day)
    GROUP BY metric, day
), compared AS (
    SELECT counts.metric, counts.day, counts.n, median(earlier.n) AS expected
    FROM counts
    JOIN counts earlier
      ON earlier.metric = counts.metric AND counts.day - earlier.day IN (7, 14, 21, 28)
    WHERE counts.day >= DATE '2023-09-29'
    GROUP BY ALL
)
SELECT *, CASE WHEN n > 2 * expected THEN 'high'
               WHEN n < expected / 2 THEN 'low'
               ELSE 'normal' END AS verdict
FROM compared
