"""Approximate aggregations computed from bounded-size sketches."""
