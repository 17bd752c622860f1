-- The first entry of the camera list for each name.
SELECT camera_name AS camera, x_res, y_res, pixel_size
FROM cameras
QUALIFY camera_id = min(camera_id) OVER (PARTITION BY camera_name)
