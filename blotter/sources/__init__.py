"""Readers and writers for CSV, Parquet, shapefiles and versioned tables."""
