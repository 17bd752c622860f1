WITH frames AS (
    SELECT frame_type, camera, x, exposure, night
    FROM catalog_rows
    WHERE usable AND obs_ts IS NOT NULL AND camera <> '<unknown>'
),
lights AS (
    SELECT camera, x, exposure, night, count(*) AS n_lights
    FROM frames WHERE frame_type = 'LIGHT' GROUP BY ALL
),
counted AS (
    SELECT
        lights.*,
        count(*) FILTER (frame_type = 'DARK' AND other.exposure = lights.exposure) AS n_darks,
        count(*) FILTER (frame_type = 'BIAS') AS n_bias
    FROM lights
    LEFT JOIN frames other
        ON other.camera = lights.camera AND other.x = lights.x
        AND other.night BETWEEN lights.night - 30 AND lights.night + 30
    GROUP BY ALL
)
SELECT *, n_darks > 0 AND n_bias > 0 AS covered FROM counted
