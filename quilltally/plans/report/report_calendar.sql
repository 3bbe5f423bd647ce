WITH calendar AS (
    SELECT as_of::DATE AS as_of, unnest([1, 7, 30]) AS days
    FROM generate_series(DATE '2023-09-02', DATE '2024-02-05', INTERVAL 1 DAY) dates(as_of)
), due AS (
    SELECT *, CASE days WHEN 1 THEN 'Daily' WHEN 7 THEN 'Weekly' ELSE 'Monthly' END AS label,
           (as_of - days)::TIMESTAMP AS window_start, as_of::TIMESTAMP AS window_end
    FROM calendar
    WHERE days = 1 OR (days = 7 AND isodow(as_of) = 7) OR (days = 30 AND day(as_of) = 1)
)
SELECT due.*, count(time) AS n_actions, max(loaded_at) AS last_loaded_at, false AS stored
FROM due LEFT JOIN actions ON time BETWEEN window_start AND window_end
GROUP BY ALL
