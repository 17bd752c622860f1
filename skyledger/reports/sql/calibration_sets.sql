WITH frames AS (
    SELECT
        id, frame_type, camera, x, y, obs_ts,
        if(frame_type IN ('DARK', 'DARK_FLAT'), exposure, NULL) AS exposure,
        if(frame_type = 'FLAT', telescope, NULL) AS telescope,
        if(frame_type = 'FLAT', filter_name, NULL) AS filter_name
    FROM catalog_rows
    WHERE frame_type IN ('DARK', 'BIAS', 'FLAT', 'DARK_FLAT')
        AND usable AND obs_ts IS NOT NULL AND camera <> '<unknown>'
    QUALIFY md5sum IS NULL OR id = min(id) OVER (PARTITION BY md5sum)
),
marked AS (
    SELECT *, obs_ts > lag(obs_ts) OVER setup + INTERVAL 6 HOUR AS after_pause
    FROM frames
    WINDOW setup AS (
        PARTITION BY frame_type, camera, x, y, exposure, telescope, filter_name ORDER BY obs_ts
    )
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER setup AS series
    FROM marked
    WINDOW setup AS (
        PARTITION BY frame_type, camera, x, y, exposure, telescope, filter_name ORDER BY obs_ts
    )
)
SELECT
    frame_type, camera, x, y, exposure, telescope, filter_name,
    min(obs_ts) AS first_at,
    max(obs_ts) AS last_at,
    count(*) AS n,
    count(*) >= 10 AS enough
FROM numbered
GROUP BY frame_type, camera, x, y, exposure, telescope, filter_name, series
