WITH contents AS (
    SELECT md5sum, count(*) AS n, min(id) AS keep_id FROM frame_catalog GROUP BY md5sum
)
SELECT id, md5sum, n AS instances, n > 1 AS duplicate, keep_id, id <> keep_id AS delete_me
FROM frame_catalog
LEFT JOIN contents USING (md5sum)
