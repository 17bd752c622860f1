SELECT
    id,
    coalesce(c.md5sum, actual_md5) AS md5sum,
    if(c.md5sum IS NULL AND actual_md5 IS NULL, true, c.file_not_found) AS file_not_found,
    c.md5sum IS NULL AND actual_md5 IS NOT NULL AS hashed
FROM frame_catalog c
LEFT JOIN library_checksums USING (folder, file_name)
