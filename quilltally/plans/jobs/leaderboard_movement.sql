WITH sundays AS (
    SELECT generate_series::DATE AS as_of
    FROM generate_series(DATE '2023-08-27', DATE '2024-02-04', INTERVAL 7 DAY)
), scores AS (
    SELECT as_of, userid AS user_name, coalesce(sum(endtime - starttime), 0)::BIGINT AS runtime_ms
    FROM sundays JOIN jobs ON started BETWEEN as_of - 7 AND as_of
    WHERE state = 'FINISHED' AND job_impl = 'CITlabHtrJob'
    GROUP BY as_of, userid
), ranked AS (
    SELECT as_of, row_number() OVER ranking::INT AS rank, user_name, runtime_ms
    FROM scores
    WINDOW ranking AS (PARTITION BY as_of ORDER BY runtime_ms DESC, user_name NULLS LAST)
), shown AS (
    SELECT *, list(as_of) OVER (PARTITION BY user_name) AS appearances
    FROM ranked
    WHERE rank <= 5 AND as_of >= DATE '2023-09-03'
)
SELECT shown.as_of, shown.rank, shown.user_name, shown.runtime_ms,
       earlier.rank AS previous_rank, earlier.runtime_ms AS previous_runtime_ms,
       (SELECT min(shown.as_of - sundays.as_of) // 7 FROM sundays
        WHERE sundays.as_of < shown.as_of
          AND NOT list_contains(appearances, sundays.as_of))::INT AS weeks_on_board
FROM shown
LEFT JOIN ranked earlier
  ON earlier.as_of = shown.as_of - 7 AND earlier.user_name IS NOT DISTINCT FROM shown.user_name
