WITH lost AS (
    SELECT id, md5sum
    FROM frame_catalog
    ANTI JOIN library_files USING (folder, file_name)
    WHERE md5sum IS NOT NULL
),
orphans AS (
    SELECT *
    FROM library_checksums
    ANTI JOIN frame_catalog USING (folder, file_name)
    WHERE contains(file_name, '.fit') AND NOT starts_with(file_name, '.')
)
SELECT
    id,
    count(actual_md5) AS n_candidates,
    first(folder ORDER BY folder, file_name) AS new_folder,
    first(file_name ORDER BY folder, file_name) AS new_file
FROM lost
LEFT JOIN orphans ON actual_md5 = md5sum
GROUP BY id
