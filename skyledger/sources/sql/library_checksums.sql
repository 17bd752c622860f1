-- The library's files with the checksum of what they hold now.
SELECT folder, file_name, size_bytes, md5(file_bytes) AS actual_md5
FROM library_files
