WITH totals AS (
    SELECT
        session_month, object_name, count(*) AS n,
        round(sum(coalesce(exposure, 0)), 3) AS total_exposure
    FROM catalog_rows
    WHERE frame_type = 'LIGHT' AND usable AND object_name IS NOT NULL AND obs_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    session_month, CAST(row_number() OVER ranking AS INT) AS place, object_name, n, total_exposure
FROM totals
WINDOW ranking AS (PARTITION BY session_month ORDER BY total_exposure DESC, object_name)
QUALIFY place <= 5
