"""Features for a step-detection model: motion and distance per user, device and second."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .zones import MACHINE_LEARNING_CURATED_SQL

_PAIR = ["user", "serialNumber", "timestamp", "distanceFromObject", "x", "y", "z"]


def training_feature_windows(pairs: DataFrame) -> DataFrame:
    """One row per user, device and second of the training table that has a pair.

    Equal pairs count once, so repeated deliveries and repeated customer records carry
    no weight.  The magnitude of the motion is null unless x, y and z are all finite
    numbers; nulls are left out of the figures.
    """
    axes = [F.col(c).cast("double") for c in ("x", "y", "z")]
    squares = sum((c * c for c in axes[1:]), axes[0] * axes[0])
    finite = squares < float("inf")  # squares of floats stay far below a double's limit; NaN is above it
    rows = pairs.select(*_PAIR).dropDuplicates().select(
        "user",
        "serialNumber",
        F.try_subtract("timestamp", F.pmod("timestamp", F.lit(1000))).alias("window_start"),
        F.col("distanceFromObject").alias("distance"),
        F.when(finite, F.sqrt(squares)).alias("magnitude"),
    )
    figures = [
        f(name).alias(f"{name}_{what}")
        for name in ("distance", "magnitude")
        for what, f in (("min", F.min), ("max", F.max), ("mean", F.avg))
    ]
    return rows.groupBy("user", "serialNumber", "window_start").agg(F.count(F.lit(1)).alias("pairs"), *figures)


# SQL statement of the features over the landing views.
TRAINING_FEATURE_WINDOWS_SQL = f"""
SELECT "user", serialNumber, window_start, count(*) AS pairs,
       min(distance) AS distance_min, max(distance) AS distance_max, avg(distance) AS distance_mean,
       min(magnitude) AS magnitude_min, max(magnitude) AS magnitude_max, avg(magnitude) AS magnitude_mean
FROM (
  SELECT "user", serialNumber, "timestamp" - (("timestamp" % 1000) + 1000) % 1000 AS window_start,
         distanceFromObject AS distance,
         CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z)
              THEN sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) END AS magnitude
  FROM (SELECT DISTINCT "user", serialNumber, "timestamp", distanceFromObject, x, y, z
        FROM ({MACHINE_LEARNING_CURATED_SQL})))
GROUP BY ALL
"""
