WITH RECURSIVE uses AS (
    SELECT DISTINCT session_id, image_id
    FROM process_log_files
    WHERE session_id IN (SELECT id FROM process_log)
),
links AS (
    SELECT DISTINCT a.session_id AS one, b.session_id AS other
    FROM uses a JOIN uses b USING (image_id)
),
chains AS (
    SELECT id AS one, id AS other FROM process_log
    UNION
    SELECT chains.one, links.other FROM chains JOIN links ON links.one = chains.other
),
members AS (SELECT one AS session_id, min(other) AS family_id FROM chains GROUP BY one),
families AS (
    SELECT family_id, count(DISTINCT session_id) AS n_sessions, count(DISTINCT image_id) AS n_images
    FROM members LEFT JOIN uses USING (session_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
