WITH delays AS (
    SELECT date_trunc('week', time)::DATE AS week, loaded_at,
           (time::DATE + 1)::TIMESTAMP AS due,
           CASE row_number() OVER (PARTITION BY user_id, user_name, type_id, time ORDER BY loaded_at)
               WHEN 1 THEN greatest((epoch_us(loaded_at) - epoch_us(time)) // 1000000, 0)
           END AS delay_s
    FROM actions
    WHERE time IS NOT NULL
), ranked AS (
    SELECT *, count(delay_s) OVER (PARTITION BY week ORDER BY delay_s) AS not_later,
           count(delay_s) OVER (PARTITION BY week) AS n
    FROM delays
)
SELECT week, count(*) AS n_actions,
       avg((loaded_at <= due)::INT) AS complete_after_0h,
       avg((loaded_at <= due + INTERVAL 1 HOUR)::INT) AS complete_after_1h,
       avg((loaded_at <= due + INTERVAL 24 HOUR)::INT) AS complete_after_24h,
       avg((loaded_at <= due + INTERVAL 168 HOUR)::INT) AS complete_after_168h,
       min(delay_s) FILTER (not_later * 100 >= n * 50) AS p50_delay_s,
       min(delay_s) FILTER (not_later * 100 >= n * 99) AS p99_delay_s
FROM ranked
GROUP BY week
