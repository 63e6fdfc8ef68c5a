"""Shuffle rows uniformly at random into exactly sized shards without a global sort.

Rows move from source partitions to target partitions, each a contiguous range of slots in one shard. Under a uniform
permutation, the row counts sent from each source to each target follow a hypergeometric distribution (Gustedt,
2003). This small communication matrix is sampled first. Each source then permutes its rows and distributes them
according to its row of the matrix, and each target permutes the rows it receives.
"""

import json
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.corpus import doc_key, unique_column_name

ROWS_PER_PARTITION = 1_024

# Caps the communication matrix, and therefore the broadcast, at 2,048 x 2,048 counts (32 MB).
MAX_PARTITIONS = 2_048


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends on the ids, texts and
    parameters, not on input order or partitioning, so task retries are deterministic.
    Rows with identical text are placed independently, and duplicate rows each get their own slot. If there are
    fewer rows than shards, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    hash_col, source_col, rank_col, target_col, ends_col, placement_col = (
        unique_column_name(docs, base_name)
        for base_name in ("ticket", "origin", "local_rank", "target", "ends", "place")
    )
    n_partitions = min(MAX_PARTITIONS, -(-docs.count() // rows_per_partition) or 1)
    targets_per_shard = max(1, n_partitions // n_shards)
    n_sources = max(
        1, min(n_partitions, MAX_PARTITIONS**2 // (n_shards * targets_per_shard))
    )

    hashed = docs.withColumn(hash_col, F.xxhash64(F.lit(seed), doc_key()))
    hashed = hashed.withColumn(source_col, F.pmod(hash_col, F.lit(n_sources)))
    counts_by_source = dict(hashed.groupBy(source_col).count().collect())
    source_sizes = [counts_by_source.get(source, 0) for source in range(n_sources)]
    targets = [
        (shard, first_slot, size)
        for shard, sizes in enumerate(
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(sum(source_sizes), n_shards)
        )
        for first_slot, size in zip(accumulate(sizes, initial=0), sizes, strict=False)
    ]
    matrix = sample_communication_matrix(
        source_sizes, [size for _, _, size in targets], seed
    )

    routed = hashed.withColumn(rank_col, _random_rank(source_col, hash_col, "send"))
    routed = routed.join(
        _build_lookup_table(docs, matrix.cumsum(axis=1).tolist(), source_col, ends_col),
        source_col,
    )
    routed = _with_bisect_right(
        routed, target_col, F.col(ends_col), F.col(rank_col), len(targets)
    ).drop(source_col, rank_col, ends_col)
    shuffled = routed.withColumn(
        rank_col, _random_rank(target_col, hash_col, "receive")
    )
    shuffled = shuffled.join(
        _build_lookup_table(docs, targets, target_col, placement_col), target_col
    )
    columns = {
        "shard": F.col(placement_col)[0].cast("int"),
        "slot": F.col(placement_col)[1] + F.col(rank_col),
    }
    return shuffled.withColumns(columns).drop(
        hash_col, target_col, rank_col, placement_col
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new Parquet directory partitioned by shard, without reshuffling."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    source_sizes: list[int], target_sizes: list[int], seed: int
) -> np.ndarray:
    """Sample the number of rows each source sends to each target under a uniformly random permutation.

    Each cell is a hypergeometric draw from the slots not yet filled by earlier sources.
    """
    # Unlike np.random.Generator, RandomState supports populations over a billion and is stable across versions.
    rng = np.random.RandomState(seed % 2**32)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    free_slots = list(target_sizes)
    for source, n_unsent in enumerate(source_sizes):
        remaining_slots = sum(free_slots)
        for target in range(len(free_slots)):
            if not n_unsent:
                break
            remaining_slots -= free_slots[target]
            n_sent = matrix[source, target] = rng.hypergeometric(
                free_slots[target], remaining_slots, n_unsent
            )
            free_slots[target] -= n_sent
            n_unsent -= n_sent
    return matrix


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _random_rank(partition_col: str, hash_col: str, salt: str) -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(F.xxhash64(F.lit(salt), hash_col))
        )
        - 1
    )


def _build_lookup_table(
    docs: DataFrame, rows: list, index_col: str, value_col: str
) -> DataFrame:
    """Build a broadcast lookup table from lists of integers, embedded in the query plan as a single literal."""
    rows_literal = F.from_json(
        F.lit(json.dumps(rows, separators=(",", ":"))), "array<array<long>>"
    )
    return F.broadcast(
        docs.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(rows_literal).alias(index_col, value_col)
        )
    )


def _with_bisect_right(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, length: int
) -> DataFrame:
    """Add a column counting the elements of an ascending array that are at most ``value``, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(length.bit_length()))):
        candidate = F.col(output_col) + step
        df = df.withColumn(
            output_col,
            F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
                F.col(output_col)
            ),
        )
    return df
