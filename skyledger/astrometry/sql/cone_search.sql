SELECT
    id, object_name, ra_deg, dec_deg,
    degrees(2 * asin(least(1, sqrt(
        sin(radians(dec_deg - 27.4) / 2) ^ 2
        + cos(radians(dec_deg)) * cos(radians(27.4)) * sin(radians(ra_deg - 0.1) / 2) ^ 2
    )))) AS separation_deg
FROM catalog_rows
WHERE frame_type = 'LIGHT' AND if(has_pointing, separation_deg <= 1, false)
