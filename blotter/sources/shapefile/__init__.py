"""Shapefile reader and writer. All decoding and encoding runs on executors, partitioned by record range."""

from blotter.sources.shapefile.reader import read_zone_release, shapefile_scan
from blotter.sources.shapefile.writer import shapefile_sink

__all__ = ["read_zone_release", "shapefile_scan", "shapefile_sink"]
