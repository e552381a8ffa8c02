"""Dealer segmentation using k-means clustering."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import is_priced, rev_per_unit, row_count
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize

FEATURES = ["log_rows", "log_price", "log_units"]
SEED = 1
DEALERS_PER_TASK = 100_000

# A standard deviation below this is floating-point error, so the feature is treated as constant.
MIN_STDDEV = 1e-9


def dealer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster dealers into at most ``segments`` groups by sales volume, price level and deal size."""
    dealers = materialize(
        Dataset(spark, data_dir)
        .sales()
        .filter(F.isnotnull("dealer_id") & is_priced())
        .groupBy("dealer_id")
        .agg(
            F.log(F.count(F.lit(1))).alias("log_rows"),
            F.avg(F.log(rev_per_unit())).alias("log_price"),
            F.log(F.avg("units_sold")).alias("log_units"),
        )
    )
    return with_segments(dealers, segments)


def with_segments(dealers: DataFrame, segments: int) -> DataFrame:
    """Add ``segment`` using k-means on the standardised ``FEATURES``, numbering segments by ascending sales volume."""
    stats = dealers.agg(
        row_count("dealers"),
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES),
    ).first()
    if not stats["dealers"] or segments == 1:
        return dealers.withColumn("segment", F.lit(0))

    features = [_standardise_feature(name, stats[name]) for name in FEATURES]
    # k-means samples its initial centroids by row position, so make the partitioning and row order deterministic.
    num_partitions = max(ceil(stats["dealers"] / DEALERS_PER_TASK), 4)
    partitioned_dealers = dealers.repartition(
        num_partitions, "dealer_id"
    ).sortWithinPartitions("dealer_id")
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=segments, seed=SEED, maxIter=50, tol=0.01, solver="row")
    model = k_means.fit(
        partitioned_dealers.select(F.array(*features).alias("features"))
    )

    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return dealers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardise_feature(name: str, stats: Row) -> Column:
    """Scale a feature to zero mean and unit variance. The result is non-nullable, as MLlib requires."""
    mean, stddev = stats
    return (
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
        if stddev > MIN_STDDEV
        else F.lit(0.0)
    )
