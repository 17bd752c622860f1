WITH RECURSIVE named AS (
    SELECT
        object_name,
        md5sum,
        translate(object_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _-', 'abcdefghijklmnopqrstuvwxyz')
            AS spelling
    FROM frame_catalog
    WHERE frame_type = 'LIGHT' AND object_name <> ''
),
names AS (SELECT object_name, spelling, count(*) AS n FROM named GROUP BY ALL),
links AS (
    SELECT a.object_name AS one, b.object_name AS other FROM named a JOIN named b USING (md5sum)
    UNION
    SELECT a.object_name, b.object_name FROM names a JOIN names b USING (spelling)
),
chains AS (
    SELECT one, other FROM links
    UNION
    SELECT chains.one, links.other FROM chains JOIN links ON links.one = chains.other
)
SELECT
    own.object_name,
    own.n,
    first(kin.object_name ORDER BY kin.n DESC, kin.object_name) AS canonical_name,
    count(*) AS group_size
FROM chains
JOIN names own ON own.object_name = one
JOIN names kin ON kin.object_name = other
GROUP BY ALL
