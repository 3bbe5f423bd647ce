WITH engines(job_impl, engine) AS (
    VALUES ('CITlabHtrJob', 'htr'),
           ('FinereaderOcrJob', 'ocr'),
           ('CITlabAdvancedLaJobMultiThread', 'layout'),
           ('CITlabHtrTrainingJob', 'training'),
           ('CITlabHtrPlusTrainingJob', 'training')
), scores AS (
    SELECT engine, userid AS user_name,
           coalesce(sum(endtime - starttime), 0)::BIGINT AS runtime_ms,
           coalesce(sum(total_work), 0)::BIGINT AS work_units
    FROM jobs JOIN engines USING (job_impl)
    WHERE state = 'FINISHED' AND started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY engine, userid
)
SELECT engine, row_number() OVER board::INT AS rank, user_name, runtime_ms, work_units
FROM scores
WINDOW board AS (PARTITION BY engine ORDER BY runtime_ms DESC, user_name NULLS LAST)
QUALIFY rank <= if(engine = 'training', 6, 5)
