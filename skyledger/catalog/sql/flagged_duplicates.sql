WITH contents AS (SELECT md5sum, count(*) AS instances_now FROM frame_catalog GROUP BY md5sum)
SELECT
    id, folder, file_name, md5sum, instances AS stored_instances, instances_now,
    instances_now > 1 AS still_duplicate
FROM frame_catalog
LEFT JOIN contents USING (md5sum)
WHERE duplicate = 1
