"""Cluster accounts into behavioural segments by their distribution of product events."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
)

from runrate.functions.columns import alias_columns
from runrate.operators.signups import filter_events_by_name
from runrate.sources.scratch import stage
from runrate.vocabulary import EVENT_NAMES

_SEED = 1


def usage_clusters(events: DataFrame, num_clusters: int, min_events: int) -> DataFrame:
    """Cluster accounts with at least ``min_events`` events in ``EVENT_NAMES`` using k-means.

    An account's profile is the relative frequency of each event name. ``distance`` is the
    Euclidean distance from that profile to its cluster centroid; large values indicate outliers.
    """
    event_shares = alias_columns(
        {name: count_if(col("name") == name) / count("*") for name in EVENT_NAMES}
    )
    # Stage the profiles so that training, averaging and scoring do not each rescan the events.
    profiles = stage(
        filter_events_by_name(events, "account_id", EVENT_NAMES)
        .groupBy("account_id")
        .agg(count("*").alias("event_count"), *event_shares)
        .filter(col("event_count") >= min_events)
    )
    clustered = _assign_clusters(profiles, num_clusters)
    centroids = clustered.groupBy("cluster_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in EVENT_NAMES)
    )
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in EVENT_NAMES
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "account_id",
        "event_count",
        "cluster_id",
        sqrt(squared_distance).alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``, numbered in centroid sort order so that IDs are stable across runs."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(array(*EVENT_NAMES)))
    # The default block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=_SEED, solver="row").fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).withColumn(
        "cluster_id", get(cluster_ids, "prediction")
    )
