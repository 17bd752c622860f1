"""Loading, staging, editing, validating and exporting the frame catalog."""
