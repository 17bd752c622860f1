SELECT
    camera, frame_type, filter_name, folder, CAST(obs_ts AS DATE) AS obs_date,
    count(*) AS n,
    sum(exposure) AS total_exposure
FROM catalog_rows
WHERE is_calibration
GROUP BY ALL
