WITH deletions AS (
    SELECT docid, max(started) AS deleted_at FROM jobs
    WHERE type = 'Delete Document' AND state = 'FINISHED'
    GROUP BY docid
), in_use AS (
    SELECT image_id FROM doc_pages SEMI JOIN doc_md USING (docid) ANTI JOIN deletions USING (docid)
)
SELECT images.image_id, created, count(pageid) AS n_pages,
       CASE WHEN n_pages = 0 THEN 'unplaced'
            WHEN count(deletions.docid) = n_pages THEN 'deleted'
            ELSE 'orphaned' END AS reason,
       CASE reason WHEN 'deleted' THEN max(deleted_at) END AS unused_since
FROM images
ANTI JOIN in_use USING (image_id)
LEFT JOIN doc_pages USING (image_id)
LEFT JOIN deletions USING (docid)
GROUP BY images.image_id, created
