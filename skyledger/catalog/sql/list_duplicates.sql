SELECT id, folder, file_name, md5sum, count(*) OVER copies AS instances
FROM frame_catalog
WHERE md5sum IS NOT NULL
WINDOW copies AS (PARTITION BY md5sum)
QUALIFY count(*) OVER copies > 1
