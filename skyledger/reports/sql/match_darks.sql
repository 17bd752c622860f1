WITH frames AS (
    SELECT id, frame_type, camera, x, y, exposure, obs_ts
    FROM catalog_rows
    WHERE usable AND obs_ts IS NOT NULL AND camera <> '<unknown>'
)
SELECT
    light.id,
    dark.id AS dark_id,
    (epoch_us(dark.obs_ts) - epoch_us(light.obs_ts)) / 1e6 AS gap_seconds
FROM (SELECT * FROM frames WHERE frame_type = 'LIGHT') light
LEFT JOIN (SELECT * FROM frames WHERE frame_type = 'DARK') dark USING (camera, x, y, exposure)
QUALIFY row_number() OVER (
    PARTITION BY light.id ORDER BY abs(gap_seconds), dark.obs_ts, dark.id
) = 1
