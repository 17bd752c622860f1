"""Reports on targets, calibration, equipment, processing and storage."""
