SELECT DISTINCT md5sum FROM frame_catalog WHERE md5sum IS NOT NULL
