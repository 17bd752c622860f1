"""Frame astrometry: plate solutions, pointing accuracy, sky searches and mosaics."""
