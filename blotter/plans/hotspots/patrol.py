"""Place patrol posts by clustering each district's incidents with weighted k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.operators.incidents import aggregate_by_location
from blotter.operators.kmeans import kmeans
from blotter.sources.parquet import load_table

_TOLERANCE_DEGREES = 0.0004


def compute_patrol_posts(incidents: DataFrame, max_posts: int = 4) -> DataFrame:
    """Compute up to ``max_posts`` posts per district using k-means on squared planar distance to its incidents.

    ``incidents`` is the number of incidents nearest to each post, and ``cost`` is the sum of their squared distances.
    """
    location_counts = aggregate_by_location(
        incidents.where("district IS NOT NULL"), "district"
    )
    points = location_counts.selectExpr(
        "district", "array(x, y) AS vector", "incidents AS weight"
    )
    assignments = kmeans(points, ["district"], max_posts, _TOLERANCE_DEGREES)
    cost = F.sum(col("weight") * col("squared_distance"))
    cluster_stats = assignments.groupBy("district", "cluster", "centre").agg(
        F.sum("weight").alias("incidents"), cost.alias("cost")
    )
    patrol_posts = cluster_stats.selectExpr(
        "district",
        "cluster AS post_no",
        "centre[0] AS x",
        "centre[1] AS y",
        "incidents",
        "cost",
    )
    return patrol_posts.withColumn(
        "district_incidents", F.sum("incidents").over(Window.partitionBy("district"))
    )


def run_patrol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to four patrol posts for each district."""
    return compute_patrol_posts(load_table(spark, data_dir, "incidents"))
