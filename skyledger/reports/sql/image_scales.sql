SELECT
    object_name, camera, x_res, y_res, pixel_size, focal_length,
    round(pixel_size * x_res * 3.46 / nullif(focal_length, 0)) AS x_scale,
    round(pixel_size * y_res * 3.46 / nullif(focal_length, 0)) AS y_scale
FROM frame_catalog
JOIN sensors USING (camera)
WHERE translate(frame_type, 'light', 'LIGHT') = 'LIGHT'
QUALIFY row_number() OVER (
    PARTITION BY object_name, camera ORDER BY coalesce(focal_length, 0) = 0, id
) = 1
