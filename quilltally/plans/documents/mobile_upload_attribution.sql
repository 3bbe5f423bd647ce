SELECT pageid, doc_pages.docid, created, jobid, userid,
       coalesce(contains(useragent, 'Android'), false) AS mobile
FROM doc_pages
JOIN images USING (image_id)
LEFT JOIN jobs ON jobs.docid = doc_pages.docid AND started <= created
LEFT JOIN session_history USING (session_history_id)
QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY started DESC, jobid DESC) = 1
