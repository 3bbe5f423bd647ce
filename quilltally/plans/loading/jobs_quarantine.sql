WITH checked AS (
    SELECT jobid,
           unnest([
               if(userid IS NULL, 'no_owner', NULL),
               if(state = 'FINISHED' AND started IS NULL, 'no_start', NULL),
               if(state = 'FINISHED' AND (starttime IS NULL OR endtime IS NULL),
                  'no_duration', NULL),
               if(endtime < starttime, 'negative_duration', NULL),
               if(total_work < 0, 'negative_work', NULL),
               if(state <> 'FINISHED'
                  AND translate(trim(state, ' '), 'finshed', 'FINSHED') = 'FINISHED',
                  'misspelt_state', NULL)
           ]) AS problem,
           userid, state, started
    FROM jobs
)
SELECT * FROM checked WHERE problem IS NOT NULL
