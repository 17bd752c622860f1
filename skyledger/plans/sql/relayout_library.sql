WITH placed AS (
    SELECT
        id,
        folder AS orig_folder,
        file_name AS orig_file,
        printf('%06d_', id) AS prefix,
        [object_name, camera] || CASE
            WHEN frame_type IN ('DARK', 'BIAS', 'DARK_FLAT') THEN [frame_type]
            WHEN frame_type = 'FLAT' THEN [frame_type, nullif(telescope, '<none>')]
            ELSE [nullif(telescope, '<none>')]
        END || [nullif(filter_name, '<none>'), session_month] AS levels
    FROM catalog_rows
)
SELECT
    id,
    '/library/' || array_to_string(
        [if(coalesce(v, '') IN ('', '.', '..'), '_none_', replace(v, '/', '_')) FOR v IN levels],
        '/'
    ) AS folder,
    if(starts_with(orig_file, prefix), orig_file, prefix || orig_file) AS file_name,
    orig_folder,
    orig_file,
    folder IS DISTINCT FROM orig_folder OR file_name IS DISTINCT FROM orig_file AS moved
FROM placed
