SELECT created::DATE AS day, uploader,
       count(*) AS image_uploads, count(DISTINCT image_id) AS distinct_images
FROM images JOIN doc_pages USING (image_id) JOIN doc_md USING (docid)
WHERE created IS NOT NULL
GROUP BY day, uploader
