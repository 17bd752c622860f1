WITH unlisted AS (
    SELECT 'camera' AS kind, CAST(x AS DOUBLE) AS measure, count(*) AS n
    FROM frame_catalog WHERE camera = '<unknown>' GROUP BY x
    UNION ALL
    SELECT 'telescope', focal_length, count(*)
    FROM frame_catalog WHERE telescope = '<unknown>' GROUP BY focal_length
),
listed AS (
    SELECT 'camera' AS kind, camera_id AS id, camera_name AS name, CAST(x_res AS DOUBLE) AS size
    FROM cameras
    UNION ALL
    SELECT 'telescope', telescope_id, telescope_name, focal_length FROM telescopes
)
SELECT kind, measure, n, name AS nearest_name, abs(size - measure) AS distance
FROM unlisted
LEFT JOIN (SELECT * FROM listed WHERE name IS NOT NULL AND size IS NOT NULL) USING (kind)
WHERE measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, measure ORDER BY distance, id) = 1
