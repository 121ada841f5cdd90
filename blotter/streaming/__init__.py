"""Structured Streaming jobs over landing exports and the delivery feed.

Each job stores its checkpoints, state and output under one folder and resumes from there on restart. Deliveries
must be in arrival order across micro-batches; order within a micro-batch doesn't matter.
"""
