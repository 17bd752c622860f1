SELECT
    CAST(3 - bit_count(grouping(object_name, filter_name, session_month)) AS INT) AS depth,
    object_name, filter_name, session_month,
    count(*) AS n,
    count(DISTINCT night) AS n_nights,
    coalesce(sum(exposure), 0) AS total_exposure
FROM catalog_rows
WHERE frame_type = 'LIGHT' AND usable
GROUP BY ROLLUP (object_name, filter_name, session_month)
