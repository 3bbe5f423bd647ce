WITH patterns AS (
    SELECT unnest(['CITlab%', '%Training%', 'CITlabHtrJob_', '%']) AS pattern
), scores AS (
    SELECT pattern, userid AS user_name,
           coalesce(sum(endtime - starttime), 0)::BIGINT AS runtime_ms,
           coalesce(sum(total_work), 0)::BIGINT AS work_units
    FROM jobs JOIN patterns ON job_impl LIKE pattern
    WHERE state = 'FINISHED' AND started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY pattern, userid
)
SELECT pattern, row_number() OVER board::INT AS rank, user_name, runtime_ms, work_units
FROM scores
WINDOW board AS (PARTITION BY pattern ORDER BY runtime_ms DESC, user_name NULLS LAST)
QUALIFY rank <= 10
UNION ALL
SELECT pattern, 0, NULL, coalesce(sum(runtime_ms), 0)::BIGINT, coalesce(sum(work_units), 0)::BIGINT
FROM patterns LEFT JOIN scores USING (pattern)
GROUP BY pattern
