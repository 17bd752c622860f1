SELECT
    id,
    coalesce(session_month, '_none_') AS session_month,
    strftime(obs_ts, '%Y-%m-%dT%H:%M:%S') AS date_obs,
    folder, file_name, object_name, dec_text, filter_name, telescope, exposure, md5sum,
    file_not_found
FROM catalog_rows
