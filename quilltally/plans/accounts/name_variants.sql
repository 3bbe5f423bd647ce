WITH mentions AS (
    SELECT user_name, 1 AS save FROM actions WHERE type_id = 1
    UNION ALL BY NAME
    SELECT userid AS user_name, jobid FROM jobs
    UNION ALL BY NAME
    SELECT uploader AS user_name, docid FROM doc_md
), uses AS (
    SELECT user_name, count(save) AS saves, count(jobid) AS jobs, count(docid) AS documents
    FROM mentions
    WHERE user_name IS NOT NULL
    GROUP BY user_name
)
SELECT *,
       first_value(user_name)
           OVER (alike ORDER BY saves + jobs + documents DESC, user_name) AS usual_name,
       count(*) OVER alike AS n_spellings
FROM uses
-- DuckDB cannot fold case. Folding keeps the dot of a capital İ, and turns ß into ss and ς into σ.
WINDOW alike AS (
    PARTITION BY nfc_normalize(replace(replace(
        lower(replace(regexp_replace(user_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'İ', 'I' || chr(775))),
        'ß', 'ss'), 'ς', 'σ'))
)
QUALIFY n_spellings > 1
