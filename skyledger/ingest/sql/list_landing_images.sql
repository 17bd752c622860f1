SELECT folder, file_name, size_bytes, contains(file_name, 'BAD_') AS is_bad
FROM landing_files
WHERE contains(file_name, '.fit') AND NOT starts_with(file_name, '.')
