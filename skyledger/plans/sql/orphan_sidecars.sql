SELECT folder, file_name, modified_at, size_bytes
FROM solver_sidecars
ANTI JOIN (
    SELECT folder, regexp_replace(file_name, '\.[^.]*$', '') || '.wcs' AS file_name
    FROM frame_catalog
) USING (folder, file_name)
