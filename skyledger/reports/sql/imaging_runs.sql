WITH marked AS (
    SELECT *, coalesce(obs_ts > lag(obs_ts) OVER rig + INTERVAL 30 MINUTE, true) AS starts_run
    FROM catalog_rows
    WHERE frame_type = 'LIGHT' AND obs_ts IS NOT NULL
    WINDOW rig AS (PARTITION BY object_name, camera, telescope ORDER BY obs_ts, id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER rig AS run
    FROM marked
    WINDOW rig AS (PARTITION BY object_name, camera, telescope ORDER BY obs_ts, id)
)
SELECT
    max(id) FILTER (starts_run) AS first_id,
    object_name, camera, telescope,
    min(obs_ts) AS run_start,
    max(obs_ts) AS run_end,
    count(*) AS n,
    count(*) FILTER (bad = 'TRUE') AS n_bad,
    sum(coalesce(exposure, 0)) AS total_exposure
FROM numbered
GROUP BY object_name, camera, telescope, run
