"""Segment sellers by their price violation patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, count_if, lit, when

from pricewatch.functions.dates import is_weekend
from pricewatch.functions.listings import discount, is_violation
from pricewatch.models.linear import with_feature_vector
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_FEATURES = ["violation_share", "mean_discount", "weekend_share"]


def seller_behaviour_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Cluster sellers by violation rate, mean discount and weekend share of violations.

    K-means is fitted on standardized features with ``num_runs`` seeds, and the lowest-cost model is
    kept. Segments are numbered from 0, from most to least compliant.
    """
    snapshots = Tables(spark, data_dir).dated_snapshots("seller", "price")
    seller_features = materialize(
        snapshots.filter("suggested_price > 0")
        .groupBy("seller")
        .agg(
            (count_if(is_violation()) / count("*")).alias("violation_share"),
            avg(when(is_violation(), discount())).alias("mean_discount"),
            avg(when(is_violation(), is_weekend().cast("int"))).alias("weekend_share"),
        )
        .fillna(0.0)
    )
    if seller_features.isEmpty():
        return seller_features.withColumn("segment", lit(0))

    vectors = with_feature_vector(seller_features, _FEATURES)
    scaled = (
        StandardScaler(inputCol="features", outputCol="scaled")
        .fit(vectors)
        .transform(vectors)
    )
    # The default solver fails when there are fewer distinct sellers than segments.
    kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, solver="row")
    kmeans.setFeaturesCol("scaled").setPredictionCol("cluster")
    models = (kmeans.setSeed(seed).fit(scaled) for seed in range(num_runs))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled
    )

    # Safe to collect: one row per cluster.
    cluster_rates = (
        clustered.groupBy("cluster")
        .agg(avg("violation_share").alias("share"))
        .collect()
    )
    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_rates, key=lambda row: (row.share, row.cluster))
    ]
    segment = array_position(lit(ranked_clusters), col("cluster")) - 1
    return clustered.select("seller", *_FEATURES, segment.cast("int").alias("segment"))
