WITH nights AS (
    SELECT frame_type, camera, telescope, filter_name, night, count(*) AS n
    FROM catalog_rows
    WHERE usable AND obs_ts IS NOT NULL AND camera <> '<unknown>'
    GROUP BY ALL
)
SELECT
    light.camera, light.telescope, light.filter_name, light.night,
    light.n AS n_lights,
    flat.night AS flat_night,
    coalesce(flat.n, 0) AS n_flats,
    CAST(light.night - flat.night AS INT) AS age_days
FROM (SELECT * FROM nights WHERE frame_type = 'LIGHT') light
LEFT JOIN (SELECT * FROM nights WHERE frame_type = 'FLAT') flat
    ON flat.camera = light.camera
    AND flat.telescope IS NOT DISTINCT FROM light.telescope
    AND flat.filter_name IS NOT DISTINCT FROM light.filter_name
    AND flat.night <= light.night
QUALIFY row_number() OVER (
    PARTITION BY light.camera, light.telescope, light.filter_name, light.night
    ORDER BY flat.night DESC
) = 1
