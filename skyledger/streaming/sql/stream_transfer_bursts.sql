WITH marked AS (
    SELECT
        folder, modified_at, size_bytes,
        modified_at > lag(modified_at) OVER (PARTITION BY folder ORDER BY modified_at)
            + INTERVAL 10 MINUTE AS after_pause
    FROM landing_files
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY folder ORDER BY modified_at) AS burst
    FROM marked
)
SELECT
    folder,
    min(modified_at) AS burst_start,
    max(modified_at) AS burst_end,
    count(*) AS n_files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM numbered
GROUP BY folder, burst
