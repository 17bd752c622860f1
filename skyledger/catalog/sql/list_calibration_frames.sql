SELECT * FROM frame_catalog WHERE id IN (SELECT id FROM catalog_rows WHERE is_calibration)
