"""Per-minute load baselines, sigma-clipped so that outliers do not inflate them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps values on the clipping boundary regardless of floating-point error.
TOLERANCE = 1e-6

_BASELINE_SCHEMA = (
    "event_type string, region string, minutes long, kept long, "
    "baseline_mean double, baseline_stddev double, rounds int"
)


def compute_clipped_baselines(
    metrics: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of events per minute for each type and region.

    Values more than ``num_stddevs`` standard deviations from the mean are removed iteratively until
    convergence; ``rounds`` counts the iterations that removed any. Spark aggregates each group to a load
    histogram, which has at most one bucket per minute of history regardless of traffic volume. The iterations
    then run on the histogram within a single task, instead of triggering a Spark job each.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sigma_clip(histogram: pa.Table) -> pa.Table:
        sorted_histogram = histogram.sort_by("load")
        loads = sorted_histogram["load"].to_numpy().astype(float)
        weights = sorted_histogram["minutes"].to_numpy()
        total_minutes, iterations = weights.sum(), 0
        mean = stddev = None
        while weights.size:
            mean = np.average(loads, weights=weights)
            stddev = (
                np.sqrt(np.cov(loads, fweights=weights)) if weights.sum() > 1 else None
            )
            is_inlier = (
                np.abs(loads - mean) <= num_stddevs * (stddev or 0.0) + TOLERANCE
            )
            if is_inlier.all():
                break
            loads = loads[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1
            mean = stddev = None
        return pa.table(
            {
                "event_type": sorted_histogram["event_type"][:1],
                "region": sorted_histogram["region"][:1],
                "minutes": pa.array([total_minutes], pa.int64()),
                "kept": pa.array([weights.sum()], pa.int64()),
                "baseline_mean": pa.array([mean], pa.float64()),
                "baseline_stddev": pa.array([stddev], pa.float64()),
                "rounds": pa.array([iterations], pa.int32()),
            }
        )

    return (
        metrics.groupBy("event_type", "region", "window_start")
        .agg(F.sum("event_count").alias("load"))
        .groupBy("event_type", "region", "load")
        .agg(F.count("*").alias("minutes"))
        .groupBy("event_type", "region")
        .applyInArrow(sigma_clip, _BASELINE_SCHEMA)
    )
