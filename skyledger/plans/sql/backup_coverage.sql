SELECT
    object_name,
    count(*) AS n_frames,
    count(copy_md5) AS n_backed_up,
    count(*) FILTER (md5sum IS NULL) AS n_unhashed,
    coalesce(sum(exposure) FILTER (copy_md5 IS NULL), 0) AS exposure_at_risk
FROM frame_catalog
LEFT JOIN (SELECT DISTINCT md5(file_bytes) AS copy_md5 FROM restore_files) ON copy_md5 = md5sum
WHERE purged IS DISTINCT FROM 'TRUE'
GROUP BY object_name
