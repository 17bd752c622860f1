WITH judged AS (
    SELECT
        batch_id,
        id IN (SELECT id FROM frame_catalog) OR count(*) OVER (PARTITION BY id) > 1 AS clashes
    FROM staged_frames
)
SELECT
    batch_id,
    count(*) AS n_rows,
    count(*) FILTER (clashes) AS n_clashes,
    n_clashes = 0 AS appended,
    if(appended, n_rows, 0) AS n_appended
FROM judged
GROUP BY batch_id
