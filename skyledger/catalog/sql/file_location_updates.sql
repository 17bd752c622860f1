SELECT
    id AS temp_id,
    s.file_name AS new_file, s.folder AS new_folder,
    b.file_name AS old_file, b.folder AS old_folder
FROM staged_frames s
JOIN catalog_backup b USING (id)
