SELECT
    CAST(floor(ra_deg) AS INT) AS ra_cell,
    CAST(floor(dec_deg) AS INT) AS dec_cell,
    count(*) AS n,
    count(DISTINCT object_name) AS n_objects,
    sum(coalesce(exposure, 0)) AS total_exposure
FROM catalog_rows
WHERE frame_type = 'LIGHT' AND usable AND has_pointing
GROUP BY ALL
