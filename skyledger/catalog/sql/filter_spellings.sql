SELECT
    filter_name,
    CASE filter_name
        WHEN 'Red' THEN 'R' WHEN 'Green' THEN 'G' WHEN 'Blue' THEN 'B'
        WHEN 'Lum' THEN 'L' WHEN 'Sii' THEN 'SII' WHEN 'Oiii' THEN 'OIII'
        ELSE coalesce(filter_name, '<none>')
    END AS normalized_name,
    count(*) AS n
FROM frame_catalog
GROUP BY filter_name
