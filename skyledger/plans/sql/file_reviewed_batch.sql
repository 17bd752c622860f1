WITH unfiled AS (
    SELECT
        *,
        [object_name, camera] || CASE
            WHEN frame_type IN ('DARK', 'BIAS', 'DARK_FLAT') THEN [frame_type]
            WHEN frame_type = 'FLAT' THEN [frame_type, nullif(telescope, '<none>')]
            ELSE [nullif(telescope, '<none>')]
        END || [nullif(filter_name, '<none>'), strftime(obs_ts - INTERVAL 12 HOUR, '%Y-%m')]
            AS levels
    FROM staged_rows
    WHERE orig_folder IS NULL AND orig_file IS NULL
)
SELECT
    batch_id,
    id,
    '/library/' || array_to_string(
        [if(coalesce(v, '') IN ('', '.', '..'), '_none_', replace(v, '/', '_')) FOR v IN levels],
        '/'
    ) AS folder,
    printf('%06d_', id) || unfiled.file_name AS file_name,
    unfiled.folder AS orig_folder,
    unfiled.file_name AS orig_file,
    strftime(obs_ts, '%Y-%m-%dT%H:%M:%S') AS date_obs
FROM unfiled
