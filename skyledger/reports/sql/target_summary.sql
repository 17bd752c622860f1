SELECT
    object_name,
    first(camera ORDER BY id) AS camera,
    filter_name,
    CAST(obs_ts AS DATE) AS obs_date,
    first(exposure ORDER BY id) AS exposure,
    count(*) AS n,
    first(exposure ORDER BY id) * count(*) AS total_exposure,
    sum(exposure) AS sum_exposure
FROM catalog_rows
WHERE usable AND NOT is_calibration
GROUP BY object_name, filter_name, obs_date
ORDER BY object_name, filter_name NULLS FIRST, obs_date NULLS FIRST
