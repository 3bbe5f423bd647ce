WITH steps AS (
    SELECT docid, type AS from_type,
           lead(type) OVER (PARTITION BY docid ORDER BY started, jobid) AS to_type
    FROM jobs
    WHERE docid IS NOT NULL AND type IS NOT NULL AND started IS NOT NULL
)
SELECT from_type, to_type, count(*) AS n_transitions, count(DISTINCT docid) AS n_documents,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
