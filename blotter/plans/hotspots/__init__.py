"""Hotspot detection and spatial clustering of incidents."""
