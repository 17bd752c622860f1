SELECT * FROM frame_catalog WHERE frame_type = 'LIGHT'
