WITH calendar AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2024-01-26', DATE '2024-02-01', INTERVAL 1 DAY)
), periods AS (
    SELECT as_of, days, (as_of - days)::TIMESTAMP AS lo, as_of::TIMESTAMP AS hi
    FROM (SELECT as_of, unnest([1, 7, 30]) AS days FROM calendar)
    WHERE days = 1 OR (days = 7 AND isodow(as_of) = 7) OR (days = 30 AND day(as_of) = 1)
), uploads AS (
    SELECT image_id, created, uploader
    FROM images JOIN doc_pages USING (image_id) JOIN doc_md USING (docid)
)
SELECT as_of, days,
       CASE days WHEN 1 THEN 'Daily' WHEN 7 THEN 'Weekly' ELSE 'Monthly' END AS label,
       lo AS window_start, hi AS window_end,
       (SELECT count(DISTINCT user_id) FROM actions
        WHERE type_id = 2 AND time BETWEEN lo AND hi) AS active_users,
       (SELECT count(*) FROM actions WHERE type_id = 1 AND time BETWEEN lo AND hi) AS save_actions,
       (SELECT count(*) FROM jobs WHERE started BETWEEN lo AND hi) AS jobs_started,
       (SELECT count(*) FROM uploads WHERE created BETWEEN lo AND hi) AS image_uploads
FROM periods
