WITH compared AS (
    SELECT
        id,
        concat_ws(
            ',',
            if(bool_or(c.camera IS DISTINCT FROM b.camera), 'camera', NULL),
            if(bool_or(c.exposure IS DISTINCT FROM b.exposure), 'exposure', NULL),
            if(bool_or(c.file_name IS DISTINCT FROM b.file_name), 'file_name', NULL),
            if(bool_or(c.filter_name IS DISTINCT FROM b.filter_name), 'filter_name', NULL),
            if(bool_or(c.focal_length IS DISTINCT FROM b.focal_length), 'focal_length', NULL),
            if(bool_or(c.folder IS DISTINCT FROM b.folder), 'folder', NULL),
            if(bool_or(c.frame_type IS DISTINCT FROM b.frame_type), 'frame_type', NULL),
            if(bool_or(c.md5sum IS DISTINCT FROM b.md5sum), 'md5sum', NULL),
            if(bool_or(c.object_name IS DISTINCT FROM b.object_name), 'object_name', NULL),
            if(bool_or(c.telescope IS DISTINCT FROM b.telescope), 'telescope', NULL)
        ) AS changed_columns
    FROM frame_catalog c
    JOIN catalog_backup b USING (id)
    GROUP BY id
)
SELECT id, 'changed' AS change_type, changed_columns FROM compared WHERE changed_columns <> ''
UNION
SELECT id, 'added', NULL FROM frame_catalog WHERE id NOT IN (SELECT id FROM catalog_backup)
UNION
SELECT id, 'removed', NULL FROM catalog_backup WHERE id NOT IN (SELECT id FROM frame_catalog)
