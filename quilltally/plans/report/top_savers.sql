WITH scores AS (
    SELECT user_name, count(*) AS n
    FROM actions
    WHERE type_id = 1 AND time BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY user_name
)
SELECT row_number() OVER (ORDER BY n DESC, user_name NULLS LAST)::INT AS rank, user_name, n
FROM scores
QUALIFY rank <= 6
