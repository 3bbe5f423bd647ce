WITH recognitions AS (
    SELECT * FROM jobs WHERE module_name = 'CITlabHtrAppModule' AND state = 'FINISHED'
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
), sizes AS (
    SELECT docid, count(*) AS n_pages
    FROM doc_pages SEMI JOIN recognitions USING (docid)
    GROUP BY docid
), covered_pages AS (
    SELECT docid, page, count(*) AS n_jobs,
           page - row_number() OVER (PARTITION BY docid ORDER BY page) AS run
    FROM selected JOIN sizes USING (docid)
    WHERE page <= n_pages
    GROUP BY docid, page
), runs AS (
    SELECT docid, run, count(*) AS n, count(*) FILTER (n_jobs > 1) AS n_repeated,
           concat_ws('-', min(page), nullif(max(page), min(page))) AS text
    FROM covered_pages
    GROUP BY docid, run
)
SELECT docid, n_pages,
       coalesce(sum(n), 0)::BIGINT AS covered,
       coalesce(sum(n_repeated), 0)::BIGINT AS repeated,
       covered / n_pages AS coverage,
       coalesce(string_agg(text, ',' ORDER BY run), '') AS page_ranges
FROM sizes LEFT JOIN runs USING (docid)
GROUP BY docid, n_pages
