WITH contents AS (
    SELECT docid, count(*) AS pages, count(DISTINCT images.image_id) AS images,
           min(created) AS first_upload
    FROM doc_pages LEFT JOIN images USING (image_id)
    GROUP BY docid
), milestones AS (
    SELECT docid,
           min(started) FILTER (module_name IN ('NcsrLaModule', 'LaModule')) AS first_layout,
           min(started) FILTER (module_name = 'CITlabHtrAppModule') AS first_htr,
           min(started) FILTER (type = 'Export Document') AS first_export
    FROM jobs
    WHERE state = 'FINISHED'
    GROUP BY docid
)
SELECT docid, uploader, coalesce(pages, 0) AS n_pages, coalesce(images, 0) AS n_images,
       first_upload,
       (SELECT count(*) FROM jobs WHERE jobs.docid = doc_md.docid) AS n_jobs,
       first_layout, first_htr, first_export,
       CASE WHEN first_export IS NOT NULL THEN 'exported'
            WHEN first_htr IS NOT NULL THEN 'recognised'
            WHEN first_layout IS NOT NULL THEN 'laid_out'
            ELSE 'untouched' END AS stage
FROM doc_md LEFT JOIN contents USING (docid) LEFT JOIN milestones USING (docid)
