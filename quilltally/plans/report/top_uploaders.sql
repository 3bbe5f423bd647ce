WITH uploads AS (
    SELECT image_id, created, uploader
    FROM images JOIN doc_pages USING (image_id) JOIN doc_md USING (docid)
), scores AS (
    SELECT uploader AS user_name, count(DISTINCT image_id) AS n
    FROM uploads
    WHERE created BETWEEN TIMESTAMP '2024-01-21' AND TIMESTAMP '2024-01-28'
    GROUP BY uploader
)
SELECT row_number() OVER (ORDER BY n DESC, user_name NULLS LAST)::INT AS rank, user_name, n
FROM scores
QUALIFY rank <= 6
