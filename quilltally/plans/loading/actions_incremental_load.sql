SELECT time::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (loaded_at > time::DATE + 1) AS late_rows,
       1 AS n_runs, max(loaded_at) AS last_loaded_at
FROM actions
GROUP BY day
