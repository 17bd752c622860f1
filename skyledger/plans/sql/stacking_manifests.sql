WITH frames AS (
    SELECT *
    FROM catalog_rows
    JOIN library_checksums USING (folder, file_name)
    WHERE frame_type = 'LIGHT' AND usable AND object_name IS NOT NULL AND md5sum = actual_md5
    QUALIFY id = min(id) OVER (PARTITION BY md5sum)
)
SELECT
    id, object_name, camera, telescope, filter_name,
    row_number() OVER (
        PARTITION BY object_name, camera, telescope, filter_name ORDER BY obs_ts NULLS LAST, id
    ) AS seq,
    folder || '/' || file_name AS path
FROM frames
