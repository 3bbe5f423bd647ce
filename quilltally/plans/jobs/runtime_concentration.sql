WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), usage AS (
    SELECT engine, userid AS user_name, sum(endtime - starttime)::BIGINT AS runtime_ms
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED'
    GROUP BY engine, userid
    HAVING runtime_ms > 0
)
SELECT engine, row_number() OVER ranking::INT AS rank, user_name, runtime_ms,
       runtime_ms / sum(runtime_ms) OVER everyone AS share,
       sum(runtime_ms) OVER ranking::BIGINT AS cumulative_ms,
       (sum(runtime_ms) OVER ranking - runtime_ms) * 5 < sum(runtime_ms) OVER everyone * 4 AS heavy
FROM usage
WINDOW everyone AS (PARTITION BY engine),
       ranking AS (PARTITION BY engine ORDER BY runtime_ms DESC, user_name NULLS LAST)
