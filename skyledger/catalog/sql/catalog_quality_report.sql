WITH tested AS (
    SELECT
        id,
        folder IS NULL OR file_name IS NULL AS no_path,
        coalesce(object_name = '', true) AS no_object,
        obs_ts IS NULL AS no_time,
        coalesce(frame_type NOT IN ('LIGHT', 'DARK', 'BIAS', 'FLAT', 'DARK_FLAT'), true)
            AS odd_frame_type,
        coalesce(exposure < 0, true) AS no_exposure,
        coalesce(camera = '<unknown>', true) AS unknown_camera,
        md5sum IS NULL AS no_checksum,
        coalesce(frame_type = 'LIGHT' AND NOT has_pointing, false) AS no_pointing
    FROM catalog_rows
),
failures AS (
    SELECT *
    FROM tested UNPIVOT (fails FOR rule_name IN (COLUMNS(* EXCLUDE id)))
    WHERE fails
),
rules AS (
    SELECT unnest([
        'no_path', 'no_object', 'no_time', 'odd_frame_type', 'no_exposure', 'unknown_camera',
        'no_checksum', 'no_pointing'
    ]) AS rule_name
)
SELECT rule_name, count(id) AS n_failed, min(id) AS first_id
FROM rules
LEFT JOIN failures USING (rule_name)
GROUP BY rule_name
