SELECT
    camera, telescope, focal_length,
    count(*) AS n,
    count(DISTINCT object_name) AS n_objects,
    count(*) FILTER (bad = 'TRUE') / count(*) AS bad_share,
    max(round(pixel_size * x_res * 3.46 / nullif(focal_length, 0))) AS x_scale,
    max(round(pixel_size * y_res * 3.46 / nullif(focal_length, 0))) AS y_scale
FROM frame_catalog
LEFT JOIN sensors USING (camera)
WHERE frame_type = 'LIGHT'
GROUP BY ALL
