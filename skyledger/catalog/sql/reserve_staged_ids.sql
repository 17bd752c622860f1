WITH claims AS (
    SELECT id, max(batch_id) AS batch_id
    FROM staged_frames ANTI JOIN frame_catalog USING (id)
    WHERE id IS NOT NULL AND batch_id IS NOT NULL
    GROUP BY id
), runs AS (
    SELECT *, id - row_number() OVER (PARTITION BY batch_id ORDER BY id) AS run FROM claims
)
SELECT batch_id, min(id) AS first_id, max(id) AS last_id, count(*) AS n_ids
FROM runs
GROUP BY batch_id, run
