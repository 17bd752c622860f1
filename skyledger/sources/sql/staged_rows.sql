-- The staging table with each row's time and numeric focal length.
SELECT
    *,
    CASE WHEN regexp_full_match(
        date_obs, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'
    ) AND date_obs >= '0001' THEN TRY_CAST(date_obs[:26] AS TIMESTAMP) END AS obs_ts,
    CASE WHEN regexp_full_match(focal_length, ' *[+-]?(\d+\.?\d*|\.\d+)([EeDd][+-]?\d+)? *')
        THEN TRY_CAST(translate(focal_length, 'Dd ', 'EE') AS DOUBLE)
    END AS any_focal_number,
    CASE WHEN isfinite(any_focal_number) THEN any_focal_number END AS focal_number
FROM staged_frames
