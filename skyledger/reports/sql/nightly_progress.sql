WITH nights AS (
    SELECT
        object_name, filter_name, night, count(*) AS n, sum(coalesce(exposure, 0)) AS night_exposure
    FROM catalog_rows
    WHERE frame_type = 'LIGHT' AND usable AND object_name IS NOT NULL AND night IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(night_exposure) OVER so_far AS running_exposure,
    CAST(night - lag(night) OVER so_far AS INT) AS days_since_last
FROM nights
WINDOW so_far AS (PARTITION BY object_name, filter_name ORDER BY night)
