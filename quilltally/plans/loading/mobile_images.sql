SELECT pageid, docid, image_id, created, count(*) AS mobile_jobs,
       count(DISTINCT [userid]) AS mobile_owners
FROM doc_pages
JOIN images USING (image_id)
JOIN jobs USING (docid)
JOIN session_history USING (session_history_id)
WHERE contains(useragent, 'Android')
GROUP BY ALL
