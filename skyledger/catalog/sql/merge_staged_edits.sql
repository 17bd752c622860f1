WITH latest AS (
    SELECT DISTINCT * FROM staged_rows QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id)
),
applied AS (
    SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT
    s.id, s.file_name, s.folder, s.object_name, s.filter_name, s.focal_number AS focal_length,
    s.exposure, s.md5sum, c.purged, c.bad, if(c.id IS NULL, 'inserted', 'updated') AS action
FROM applied s
LEFT JOIN frame_catalog c ON c.id = s.id
UNION ALL
SELECT
    id, file_name, folder, object_name, filter_name, focal_length, exposure, md5sum, purged, bad,
    'kept'
FROM frame_catalog
WHERE id NOT IN (SELECT id FROM applied)
