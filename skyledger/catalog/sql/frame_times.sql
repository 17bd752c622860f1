SELECT
    id, date_obs, obs_ts, strftime(obs_ts, '%Y-%m-%dT%H:%M:%S') AS whole_seconds, night,
    session_month
FROM catalog_rows
