WITH moves AS (
    SELECT DISTINCT
        batch_id,
        id,
        folder || '/' || file_name AS src_path,
        orig_folder || '/' || orig_file AS dst_path
    FROM staged_frames
    WHERE src_path IS NOT NULL AND dst_path IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN src_path = dst_path THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY batch_id, dst_path) > 1 THEN 'clash'
        ELSE 'move'
    END AS status
FROM moves
