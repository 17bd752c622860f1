-- The catalog with each row's time, night, pointing and review state worked out.
SELECT
    *,
    CASE WHEN regexp_full_match(
        date_obs, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'
    ) AND date_obs >= '0001' THEN TRY_CAST(date_obs[:26] AS TIMESTAMP) END AS obs_ts,
    CAST(obs_ts - INTERVAL 12 HOUR AS DATE) AS night,
    strftime(night, '%Y-%m') AS session_month,
    purged IS DISTINCT FROM 'TRUE' AND bad IS DISTINCT FROM 'TRUE' AS usable,
    translate(object_name[2:-2], 'abceilmnorst', 'ABCEILMNORST')
        IN ('CALIBRATION', 'MASTERS') AS is_calibration,
    CASE WHEN regexp_full_match(ra_text, '\d\d[ :][0-5]\d[ :][0-5]\d(\.\d+)?')
        THEN (ra_text[1:2]::INT * 3600 + ra_text[4:5]::INT * 60 + ra_text[7:]::DOUBLE) / 240
    END AS ra_deg,
    ltrim(dec_text, '+-') AS dec_digits,
    CASE WHEN regexp_full_match(dec_text, '[+-]?\d\d[ :][0-5]\d[ :][0-5]\d(\.\d+)?')
        THEN (dec_digits[1:2]::INT * 3600 + dec_digits[4:5]::INT * 60 + dec_digits[7:]::DOUBLE)
            / if(dec_text[1] = '-', -3600, 3600)
    END AS dec_deg,
    coalesce(ra_deg < 360 AND abs(dec_deg) <= 90, false) AS has_pointing,
    [
        cos(radians(dec_deg)) * cos(radians(ra_deg)),
        cos(radians(dec_deg)) * sin(radians(ra_deg)),
        sin(radians(dec_deg))
    ] AS direction
FROM frame_catalog
