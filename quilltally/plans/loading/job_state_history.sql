WITH steps AS (
    SELECT DISTINCT jobid, change_id, changed_at, deleted, if(deleted, NULL, state) AS state
    FROM job_changes
), marked AS (
    SELECT *, lag(deleted) OVER job IS DISTINCT FROM deleted
              OR lag(state) OVER job IS DISTINCT FROM state AS opens
    FROM steps
    WINDOW job AS (PARTITION BY jobid ORDER BY change_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY jobid ORDER BY change_id)::INT AS spell_no
    FROM marked
), spells AS (
    SELECT jobid, spell_no, state, deleted, count(*) AS n_changes,
           arg_min(changed_at, change_id) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY jobid ORDER BY spell_no) AS valid_to FROM spells
