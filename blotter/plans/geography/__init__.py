"""Jobs that process zones, building footprints and other polygons."""
