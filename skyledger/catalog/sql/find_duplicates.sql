WITH frames AS (
    SELECT id, folder, file_name, md5sum, id IN (SELECT image_id FROM process_log_files) AS asked
    FROM frame_catalog
)
SELECT *
FROM frames
JOIN (SELECT md5sum, min(id) AS first_asked_id FROM frames WHERE asked GROUP BY md5sum)
    USING (md5sum)
