"""Subscriber segmentation by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import count_of_type
from cellmeter.schemas import ACTIVATION, CALL, DATA_SESSION, RECHARGE, SMS
from cellmeter.workspace import cached, materialize

# Maps each feature column to the event type it counts.
COUNT_FEATURES = {
    "calls": CALL,
    "sms": SMS,
    "data_sessions": DATA_SESSION,
    "recharges": RECHARGE,
    "activations": ACTIVATION,
}

NUM_SEGMENTS = 5


def usage_segments(
    events: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each subscriber's event counts per type and a ``segment``, numbered in ascending order of usage.

    Segments are k-means clusters of log(1 + count), so that machines with millions of events do not
    dominate the clustering. Subscribers with identical counts are fitted as one weighted point.
    """
    counts = materialize(
        events.where(
            all_not_null("msisdn") & F.col("event_type").isin(*COUNT_FEATURES.values())
        )
        .groupBy("msisdn")
        .agg(
            *(
                count_of_type(event_type).alias(name)
                for name, event_type in COUNT_FEATURES.items()
            )
        ),
        "usage-counts",
    )
    features = [F.log1p(name) for name in COUNT_FEATURES]
    points = (
        counts.groupBy(*COUNT_FEATURES)
        .count()
        .select(F.array(*features).alias("point"), "count")
    )
    # K-means initialization depends on row order, so repartition and sort to make it independent of input order.
    partitioned = points.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, "point"
    )
    centres = sorted(
        _fit_cluster_centres(
            partitioned.sortWithinPartitions("point"), num_segments, seed
        ),
        key=sum,
    )
    squared_distances = [
        sum(
            (feature - coord) ** 2
            for feature, coord in zip(features, centre, strict=True)
        )
        for centre in centres
    ]
    distance_array = F.array(*squared_distances).cast("array<double>")
    return counts.withColumn(
        "segment",
        (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast("int"),
    )


def _fit_cluster_centres(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    with cached(points):
        # Spark's k-means fails with fewer points than clusters; in that case, use each point as a centre.
        if len(first_rows := points.take(num_segments)) < num_segments:
            return [row["point"] for row in first_rows]
        k_means = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.01
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    return [centre.tolist() for centre in model.clusterCenters()]
