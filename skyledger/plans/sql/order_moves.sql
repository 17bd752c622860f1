WITH RECURSIVE judged AS (
    SELECT *,
           count(*) OVER (PARTITION BY plan_name, src_path) > 1
           OR count(*) OVER (PARTITION BY plan_name, dst_path) > 1 AS clashes
    FROM (SELECT DISTINCT plan_name, src_path, dst_path FROM moves WHERE src_path <> dst_path)
),
trails AS (
    SELECT plan_name, src_path, dst_path, dst_path AS target, clashes,
           1::BIGINT AS n_moves, src_path AS smallest, NULL::BIGINT AS smallest_at
    FROM judged
    UNION ALL
    SELECT own.plan_name, own.src_path, own.dst_path, awaited.dst_path, awaited.clashes,
           n_moves + 1, least(smallest, awaited.src_path),
           if(awaited.src_path < smallest, n_moves, smallest_at)
    FROM trails AS own
    JOIN judged AS awaited ON awaited.plan_name = own.plan_name AND awaited.src_path = own.target
    WHERE NOT own.clashes AND own.target <> own.src_path
)
SELECT plan_name, src_path, dst_path,
       CASE WHEN clashes THEN if(n_moves = 1, 'clash', 'blocked')
            ELSE if(target = src_path, 'cycle', 'chain') END AS status,
       status = 'cycle' AND smallest = src_path AS parked,
       CASE status WHEN 'chain' THEN n_moves
                   WHEN 'cycle' THEN coalesce(smallest_at, n_moves) END AS step
FROM trails
QUALIFY row_number() OVER (PARTITION BY plan_name, src_path, dst_path ORDER BY n_moves DESC) = 1
