SELECT time::DATE AS day, user_id, user_name, type_id,
       if(time < TIMESTAMP '2024-01-02', 'summary', 'raw') AS tier,
       count(*) AS n_rows, count(*) FILTER (time = time::DATE) AS midnight_rows
FROM actions
GROUP BY ALL
