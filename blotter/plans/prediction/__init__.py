"""Training, scoring and evaluation of the arrest and incident type models."""
