WITH intact AS (
    SELECT id, folder, file_name, min(id) OVER (PARTITION BY md5sum) AS keep_id, size_bytes
    FROM frame_catalog
    JOIN library_checksums USING (folder, file_name)
    WHERE md5sum = actual_md5
)
SELECT spare.*
FROM intact spare
JOIN intact keeper ON keeper.id = spare.keep_id
WHERE spare.folder <> keeper.folder OR spare.file_name <> keeper.file_name
