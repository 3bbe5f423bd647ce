SELECT time::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (loaded_at > time::DATE + 1) AS late_rows,
       count(DISTINCT CASE WHEN loaded_at <= TIMESTAMP '2024-01-01' THEN 1
                           WHEN loaded_at <= TIMESTAMP '2024-01-28' THEN 2
                           ELSE 3 END)::INT AS n_runs,
       max(loaded_at) AS last_loaded_at
FROM actions
GROUP BY day
