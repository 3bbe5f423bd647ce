WITH recognitions AS (
    SELECT * FROM jobs
    WHERE module_name = 'CITlabHtrAppModule'
      AND started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
), tokens AS (
    SELECT jobid, docid, trim(unnest(string_split(pages, ',')), ' ') AS token FROM recognitions
), ranges AS (
    SELECT jobid, docid,
           try_cast(string_split(token, '-')[1] AS INT)::BIGINT AS first_page,
           try_cast(string_split(token, '-')[-1] AS INT)::BIGINT AS last_page
    FROM tokens
    WHERE regexp_full_match(token, '[0-9]+(-[0-9]+)?')
), selected AS (
    SELECT DISTINCT jobid, docid, unnest(generate_series(first_page, last_page))::INT AS page
    FROM ranges
    WHERE first_page >= 1 AND last_page - first_page BETWEEN 0 AND 99999
)
SELECT * FROM selected
