WITH frames AS (
    SELECT
        object_name,
        coalesce(exposure, 0) AS exposure,
        CASE
            WHEN filter_name IN ('L', 'Lum') THEN 'L'
            WHEN filter_name IN ('R', 'Red') THEN 'R'
            WHEN filter_name IN ('G', 'Green') THEN 'G'
            WHEN filter_name IN ('B', 'Blue') THEN 'B'
            WHEN filter_name = 'Ha' THEN 'Ha'
            WHEN filter_name IN ('OIII', 'Oiii') THEN 'OIII'
            WHEN filter_name IN ('SII', 'Sii') THEN 'SII'
            ELSE 'other'
        END AS band
    FROM catalog_rows
    WHERE frame_type = 'LIGHT' AND usable AND object_name IS NOT NULL
    QUALIFY md5sum IS NULL OR id = min(id) OVER (PARTITION BY md5sum)
)
SELECT
    object_name,
    sum(if(band = 'L', exposure, 0)) / 3600 AS hours_l,
    sum(if(band = 'R', exposure, 0)) / 3600 AS hours_r,
    sum(if(band = 'G', exposure, 0)) / 3600 AS hours_g,
    sum(if(band = 'B', exposure, 0)) / 3600 AS hours_b,
    sum(if(band = 'Ha', exposure, 0)) / 3600 AS hours_ha,
    sum(if(band = 'OIII', exposure, 0)) / 3600 AS hours_oiii,
    sum(if(band = 'SII', exposure, 0)) / 3600 AS hours_sii,
    sum(if(band = 'other', exposure, 0)) / 3600 AS hours_other
FROM frames
GROUP BY object_name
