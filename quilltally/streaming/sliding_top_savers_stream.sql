WITH nearby AS (
    SELECT user_name, time, time::DATE + unnest(range(9))::INT AS as_of
    FROM actions
    WHERE type_id = 1
), scores AS (
    SELECT as_of, user_name, count(*) AS n
    FROM nearby
    WHERE time BETWEEN as_of - 7 AND as_of
    GROUP BY as_of, user_name
)
SELECT as_of, row_number() OVER board::INT AS rank, user_name, n
FROM scores
WINDOW board AS (PARTITION BY as_of ORDER BY n DESC, user_name NULLS LAST)
QUALIFY rank <= 6
