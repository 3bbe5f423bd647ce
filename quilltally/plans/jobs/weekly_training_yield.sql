WITH events AS (
    SELECT started AS time, jobid, endtime - starttime AS ms
    FROM jobs
    WHERE state = 'FINISHED' AND job_impl IN ('CITlabHtrTrainingJob', 'CITlabHtrPlusTrainingJob')
    UNION ALL BY NAME
    SELECT created AS time, htr_id, nr_of_words FROM htr
), weeks AS (
    SELECT date_trunc('week', time)::DATE AS week,
           count(jobid) AS training_jobs, coalesce(sum(ms), 0)::BIGINT AS training_ms,
           count(htr_id) AS models, coalesce(sum(nr_of_words), 0)::BIGINT AS words
    FROM events
    WHERE time IS NOT NULL
    GROUP BY week
)
SELECT *, if(words > 0, training_ms / words, NULL) AS ms_per_word,
       sum(models) OVER (ORDER BY week)::BIGINT AS models_to_date
FROM weeks
