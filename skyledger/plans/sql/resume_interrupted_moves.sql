WITH paths AS (
    SELECT folder || '/' || file_name AS path FROM landing_files
    UNION
    SELECT folder || '/' || file_name FROM library_files
),
moves AS (
    SELECT
        batch_id, id, md5sum,
        orig_folder || '/' || orig_file AS src_path,
        folder || '/' || file_name AS dst_path
    FROM staged_frames
    WHERE src_path IS NOT NULL AND dst_path IS NOT NULL
)
SELECT
    batch_id, id, src_path, dst_path,
    CASE
        WHEN path IS NULL AND actual_md5 IS NULL THEN 'lost'
        WHEN actual_md5 IS NULL THEN 'pending'
        WHEN path IS NOT NULL AND src_path <> dst_path THEN 'both'
        ELSE 'done'
    END AS state,
    actual_md5 = md5sum AS dst_intact
FROM moves
LEFT JOIN paths ON path = src_path
LEFT JOIN library_checksums ON folder || '/' || file_name = dst_path
