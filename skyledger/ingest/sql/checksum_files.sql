SELECT folder, file_name, size_bytes, md5(file_bytes) AS md5sum FROM landing_files
