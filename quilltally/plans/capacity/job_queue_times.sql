WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), steps AS (
    SELECT DISTINCT jobid, change_id, changed_at, job_impl, if(deleted, NULL, state) AS state
    FROM job_changes
), openings AS (
    FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY jobid ORDER BY change_id)
), spells AS (
    SELECT *, lead(changed_at) OVER job AS ended, lead(state) OVER job AS next_state
    FROM openings
    WINDOW job AS (PARTITION BY jobid ORDER BY change_id)
), waits AS (
    SELECT engine, changed_at::DATE AS day, ended,
           CASE next_state
               WHEN 'RUNNING' THEN greatest((epoch_us(ended) - epoch_us(changed_at)) // 1000, 0)
           END AS wait_ms
    FROM spells JOIN engines USING (job_impl)
    WHERE state = 'WAITING'
), ranked AS (
    SELECT *, count(wait_ms) OVER (PARTITION BY engine, day ORDER BY wait_ms) AS not_longer,
           count(wait_ms) OVER (PARTITION BY engine, day) AS n
    FROM waits
)
SELECT engine, day, count(*) AS waits, count(wait_ms) AS started,
       count(ended) - count(wait_ms) AS left_queue, count(*) - count(ended) AS still_waiting,
       min(wait_ms) FILTER (not_longer * 100 >= n * 50) AS p50_wait_ms,
       min(wait_ms) FILTER (not_longer * 100 >= n * 90) AS p90_wait_ms,
       max(wait_ms) AS max_wait_ms
FROM ranked
GROUP BY engine, day
