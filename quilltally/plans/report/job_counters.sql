SELECT count(*) AS jobs_started,
       count(*) FILTER (type = 'Create Document') AS documents_created,
       count(*) FILTER (type = 'Duplicate Document') AS documents_duplicated,
       count(*) FILTER (type = 'Export Document') AS documents_exported,
       count(*) FILTER (type = 'Delete Document') AS documents_deleted,
       count(*) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS layout_jobs,
       count(*) FILTER (module_name = 'CITlabHtrAppModule') AS htr_jobs,
       count(*) FILTER (module_name = 'KwsModule') AS keyword_searches
FROM jobs
WHERE started BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
