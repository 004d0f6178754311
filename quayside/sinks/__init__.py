"""Writers: datasets in files, per-key folders and external catalog tables."""
