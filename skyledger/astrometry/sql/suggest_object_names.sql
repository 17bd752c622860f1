WITH frames AS (
    SELECT id, nullif(object_name, '') AS name, dec_deg, direction
    FROM catalog_rows
    WHERE frame_type = 'LIGHT' AND has_pointing
),
pairs AS (
    SELECT
        a.id, b.id AS other_id, b.name AS suggested_name,
        round(degrees(2 * asin(least(1, list_distance(a.direction, b.direction) / 2))) * 3600, 3)
            AS separation_arcsec
    FROM frames a
    JOIN frames b ON b.dec_deg BETWEEN a.dec_deg - 1.1 AND a.dec_deg + 1.1
    WHERE a.name IS NULL AND b.name IS NOT NULL
),
closest AS (
    SELECT *
    FROM pairs
    WHERE separation_arcsec <= 3600
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY separation_arcsec, other_id) = 1
)
SELECT id, suggested_name, separation_arcsec
FROM frames
LEFT JOIN closest USING (id)
WHERE name IS NULL
