WITH attempts AS (
    SELECT *, dense_rank() OVER (ORDER BY userid, docid, job_impl) AS series,
           row_number() OVER (ORDER BY started, jobid) AS turn
    FROM jobs
    WHERE userid IS NOT NULL AND docid IS NOT NULL AND job_impl IS NOT NULL AND started IS NOT NULL
), failures AS (
    SELECT *, (SELECT min(turn) FROM attempts later
               WHERE later.series = failed.series AND later.turn > failed.turn
                 AND later.state = 'FINISHED') AS recovery_turn
    FROM attempts failed
    WHERE state = 'FAILED'
)
SELECT failures.jobid, failures.userid, failures.docid, failures.job_impl,
       recovery.jobid AS recovered_by, recovery.started AS recovered_at,
       (SELECT count(*) FROM failures later
        WHERE later.series = failures.series AND later.turn > failures.turn
          AND coalesce(later.turn < failures.recovery_turn, true)) AS further_failures
FROM failures LEFT JOIN attempts recovery ON recovery.turn = failures.recovery_turn
