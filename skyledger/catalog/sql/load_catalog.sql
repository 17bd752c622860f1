SELECT
    id, file_name, folder, object_name, obs_ts, ra_text, dec_text, x, y, frame_type, filter_name,
    focal_length, exposure, camera, telescope, md5sum,
    duplicate = 1 AS duplicate,
    CASE WHEN instances = floor(instances) THEN TRY_CAST(instances AS BIGINT) END AS instances,
    purged = 'TRUE' AS purged,
    bad = 'TRUE' AS bad,
    file_not_found, orig_folder, orig_file
FROM catalog_rows
