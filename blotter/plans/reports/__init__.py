"""Incident counts and listings by zone, type, location and time."""
