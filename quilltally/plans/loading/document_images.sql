SELECT pageid, docid, image_id, created, uploader
FROM doc_pages JOIN images USING (image_id) JOIN doc_md USING (docid)
