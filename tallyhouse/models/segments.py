"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, count, expr

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.models.store import read_model_table
from tallyhouse.schemas import Table, omit_columns
from tallyhouse.warehouse import Warehouse

FEATURES = ("recency_days", "purchase_days", "spend")
SEED = 7

# Centroids are stored in ln(1 + feature) space. Distances are scaled by `spread`, that value's stddev over all customers.
SEGMENTS = Table(
    "models",
    "segments",
    {
        "segment": "int",
        **{f"{feature}_centre": "double" for feature in FEATURES},
        **{f"{feature}_spread": "double" for feature in FEATURES},
        "customers": "bigint",
    },
    key=("segment",),
)


def fit_segments(warehouse: Warehouse, profiles: DataFrame, k: int = 5) -> None:
    """Fit up to `k` segments on purchase `profiles` and save their centroids and sizes, numbered by ascending spend."""
    customer_count, *stddevs = profiles.selectExpr(
        "count(*)", *(f"stddev_pop({_log_transform(f)})" for f in FEATURES)
    ).first()
    stddevs = [stddev or 1.0 for stddev in stddevs]
    centroids = _fit_centroids(profiles, stddevs, k) if customer_count else []
    records = [
        (segment, *centroid, *stddevs) for segment, centroid in enumerate(centroids)
    ]
    sizes = profiles.groupBy(_nearest_segment(records).alias("segment")).agg(
        count("*").alias("customers")
    )
    segments = create_literal_df(
        warehouse.spark, omit_columns(SEGMENTS.columns, "customers"), records
    )
    warehouse.replace(SEGMENTS, segments.join(sizes, "segment"))


def assign_segments(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest saved centroid to each purchase profile, or null if the model has no segments."""
    return profiles.withColumn(
        "segment",
        _nearest_segment(
            read_model_table(warehouse, SEGMENTS).drop("customers").collect()
        ),
    )


def _fit_centroids(
    profiles: DataFrame, stddevs: Sequence[float], k: int
) -> list[list[float]]:
    scaled = array(
        *(
            expr(_log_transform(feature)) / stddev
            for feature, stddev in zip(FEATURES, stddevs, strict=True)
        )
    )
    # The default solver fails when there are fewer distinct points than centroids.
    kmeans = KMeans(k=k, seed=SEED, tol=0.005, maxIter=100, solver="row")
    model = kmeans.fit(profiles.select(array_to_vector(scaled).alias("features")))
    centroids = [(centroid * stddevs).tolist() for centroid in model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: centroid[FEATURES.index("spend")])


def _nearest_segment(segments: Sequence[Sequence]) -> Column:
    candidates = []
    for segment, *values in segments:
        axes = zip(
            FEATURES, values[: len(FEATURES)], values[len(FEATURES) :], strict=True
        )
        distance = " + ".join(
            f"pow(({_log_transform(feature)} - {centre}D) / {stddev}D, 2)"
            for feature, centre, stddev in axes
        )
        candidates.append(expr(f"struct({distance} AS distance, {segment} AS segment)"))
    return array_min(array(*candidates))["segment"] if candidates else expr("int(NULL)")


def _log_transform(feature: str) -> str:
    return f"ln(1 + greatest(double({feature}), 0))"
