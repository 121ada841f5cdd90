"""Arrest classifier built on ``pyspark.ml``: text features, training, scoring and evaluation."""
