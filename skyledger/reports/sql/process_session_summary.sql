SELECT
    s.id AS session_id,
    s.session_name,
    make_timestamp(s.create_date * 1000000) AS created_at,
    count(c.id) AS n_frames,
    count(image_id) - count(c.id) AS n_dangling,
    count(*) FILTER (NOT usable) AS n_rejected,
    coalesce(sum(exposure) FILTER (frame_type = 'LIGHT'), 0) AS light_exposure
FROM process_log s
LEFT JOIN (SELECT DISTINCT session_id, image_id FROM process_log_files) l ON l.session_id = s.id
LEFT JOIN catalog_rows c ON c.id = l.image_id
GROUP BY ALL
