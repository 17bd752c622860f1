SELECT
    object_name, filter_name,
    count(*) AS n,
    sum(coalesce(exposure, 0)) AS total_exposure,
    max(night) AS last_night
FROM catalog_rows
WHERE frame_type = 'LIGHT' AND usable AND id NOT IN (
    SELECT image_id FROM process_log_files WHERE session_id IN (SELECT id FROM process_log)
)
GROUP BY ALL
