SELECT
    id, folder, file_name,
    CASE
        WHEN actual_md5 IS NULL THEN 'missing'
        WHEN md5sum IS NULL THEN 'unhashed'
        WHEN md5sum = actual_md5 THEN 'ok'
        ELSE 'corrupt'
    END AS status,
    actual_md5
FROM frame_catalog
LEFT JOIN library_checksums USING (folder, file_name)
UNION ALL
SELECT NULL, folder, file_name, 'orphan', actual_md5
FROM library_checksums
ANTI JOIN frame_catalog USING (folder, file_name)
WHERE contains(file_name, '.fit') AND NOT starts_with(file_name, '.')
