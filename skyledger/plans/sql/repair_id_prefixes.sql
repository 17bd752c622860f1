SELECT
    id,
    folder,
    file_name AS old_file,
    printf('%06d_', id) || regexp_replace(file_name, '^\d{6,}_', '') AS new_file
FROM frame_catalog
WHERE ltrim(regexp_extract(file_name, '^(\d{6,})_', 1), '0') <> CAST(id AS VARCHAR)
