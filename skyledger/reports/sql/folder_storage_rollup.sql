WITH levels AS (
    SELECT
        folder AS holder, size_bytes, modified_at,
        unnest(range(1, len(string_split(folder, '/')))) AS level
    FROM library_files
),
held AS (
    SELECT *, array_to_string(string_split(holder, '/')[:level + 1], '/') AS folder FROM levels
)
SELECT
    folder,
    CAST(level AS INT) AS depth,
    count(*) FILTER (holder = folder) AS n_direct,
    count(*) AS n_files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    max(modified_at) AS last_modified
FROM held
GROUP BY folder, level
