"""Incident distributions by zone, block, type and time."""
