SELECT id, md5sum, min(id) OVER shot AS first_id, count(DISTINCT md5sum) OVER shot AS n_versions
FROM catalog_rows
WHERE frame_type = 'LIGHT' AND obs_ts IS NOT NULL AND md5sum IS NOT NULL
WINDOW shot AS (
    PARTITION BY camera, x, y, exposure, ra_text, dec_text, strftime(obs_ts, '%Y-%m-%d %H:%M:%S')
)
QUALIFY n_versions > 1
