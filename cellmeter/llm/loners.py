"""Prune sets that have too many unique shingles to be similar to any other set.

Pages that share a long passage or site boilerplate produce millions of MinHash collisions. Pruning them takes one
pass over their shingles, whereas pairwise comparison would be quadratic.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.corpus import map_batches
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    from_lists,
    parent_indices,
    to_lists,
)

SHINGLES_PER_BUCKET = 1 << 20


def prune_unmatchable_sets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes that could reach the Jaccard threshold.

    ``shingle_sets`` must be materialized, with one row per ``node`` holding its ``shingles``. A set's similarity
    to another is at most the fraction of its shingles that appear in any other set.
    """
    sizes = shingle_sets.select(
        "node", F.array_size("shingles").cast("long").alias("size")
    )
    num_buckets = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_BUCKET

    def bucket_shingles(batch: pa.RecordBatch) -> dict:
        """Assign shingles to buckets, deduplicating per batch so that hot shingles do not cause skew."""
        shingles, bounds = from_lists(batch["shingles"])
        distinct, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        order = np.argsort(distinct % num_buckets, kind="stable")
        bucket_ids, bucket_sizes = np.unique(distinct % num_buckets, return_counts=True)
        owners = batch["node"].to_numpy()[parent_indices(bounds)[first_idx]]
        columns = {"shingles": distinct, "owners": owners, "alone": counts == 1}
        return {
            "bucket": bucket_ids,
            **{
                name: to_lists(values[order], counts_to_offsets(bucket_sizes))
                for name, values in columns.items()
            },
        }

    def count_unique_shingles(batch: pa.RecordBatch) -> dict:
        shingles, owners, unique_in_batch = (
            np.asarray(field.flatten()) for field in batch["parts"].flatten().flatten()
        )
        _, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        nodes, unique_counts = np.unique(
            owners[first_idx[unique_in_batch[first_idx] & (counts == 1)]],
            return_counts=True,
        )
        return {"node": nodes, "own": unique_counts}

    partial_buckets = map_batches(
        shingle_sets,
        bucket_shingles,
        "bucket long, shingles array<long>, owners array<long>, alone array<boolean>",
    )
    buckets = partial_buckets.groupBy("bucket").agg(
        F.collect_list(F.struct("shingles", "owners", "alone")).alias("parts")
    )
    node_stats = sizes.unionByName(
        map_batches(buckets, count_unique_shingles, "node long, own long"),
        allowMissingColumns=True,
    )
    size = F.sum("size")
    unique_count = F.zeroifnull(F.sum("own"))
    may_reach_threshold = (
        size - unique_count
    ) * threshold.denominator >= size * threshold.numerator
    return (
        node_stats.groupBy("node")
        .agg(may_reach_threshold.alias("may_reach"))
        .where("may_reach")
        .select("node")
    )
