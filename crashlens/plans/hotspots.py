"""Spatial hotspots of collisions by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.aggregates import casualties
from crashlens.plans.clean import clean_rows
from crashlens.plans.olap import in_city
from crashlens.sinks.storage import materialize, run_dir


def nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the closest centre to (lat, lon), ties to the lower index.

    The k centres are literals in the expression, so assignment is a plain
    projection: no join, no shuffle, and it stays in generated code.
    """
    lat, lon = F.col("lat"), F.col("lon")
    cands = [
        F.struct(((lat - F.lit(a)) * (lat - F.lit(a)) + (lon - F.lit(b)) * (lon - F.lit(b))).alias("d"),
                 F.lit(i).alias("i"))
        for i, (a, b) in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))["i"]


def kmeans_fixed_point(points: DataFrame, k: int, seed: int = 7, max_rounds: int = 200) -> DataFrame:
    """Cluster (lat, lon) points into k groups and refine to a fixed point.

    Spark ML's k-means (k-means|| initialisation) gives the starting
    centres; Lloyd rounds then alternate "assign to nearest centre" and
    "move centre to the mean of its points" until no centre moves, which is
    exactly the k-means fixed point.  Each round is one pass over the points
    returning k rows to the driver.  A centre left without points is moved
    to the point farthest from its own centre.
    """
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster_id", nearest_centre(centres))
        stats = {r["cluster_id"]: r for r in assigned.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
        ).collect()}
        new = []
        for i in range(len(centres)):
            new.append((stats[i]["lat"], stats[i]["lon"]) if i in stats else None)
        if any(c is None for c in new):
            worst = _farthest_point(assigned.select("lat", "lon", "cluster_id"), centres)
            new = [c if c is not None else worst for c in new]
        moved = max(max(abs(a - c), abs(b - d)) for (a, b), (c, d) in zip(new, centres))
        centres = new
        if moved < 1e-12:
            break
    else:
        raise RuntimeError(f"centres still move after {max_rounds} rounds; allow more")
    return points.withColumn("cluster_id", nearest_centre(centres)).groupBy("cluster_id").agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"),
        F.count(F.lit(1)).alias("collisions"), F.sum("x").alias("casualties"),
    )


def _farthest_point(assigned: DataFrame, centres: list[tuple[float, float]]) -> tuple[float, float]:
    lat_c = F.element_at(F.array(*[F.lit(a) for a, _ in centres]), F.col("cluster_id") + 1)
    lon_c = F.element_at(F.array(*[F.lit(b) for _, b in centres]), F.col("cluster_id") + 1)
    d = (F.col("lat") - lat_c) * (F.col("lat") - lat_c) + (F.col("lon") - lon_c) * (F.col("lon") - lon_c)
    row = assigned.orderBy(d.desc()).select("lat", "lon").first()
    return (float(row["lat"]), float(row["lon"]))


def location_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty spatial hotspots of collisions with their centre and size."""
    rows = in_city(clean_rows(spark, data_dir)).select(
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
        casualties().alias("x"),
    )
    points = materialize(rows, run_dir(spark, "hotspot_points"))
    clusters = kmeans_fixed_point(points, k)
    return clusters.select(F.col("cluster_id").cast("int").alias("cluster_id"), "center_lat", "center_lon",
                           "collisions", "casualties")
