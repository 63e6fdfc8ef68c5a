"""Pack documents into as few training sequences as possible with an island-model grouping genetic algorithm.

Pieces are partitioned into pools of a few thousand, which is enough to fill nearly every sequence while bounding
task size. Several islands evolve packings of the same pool in separate tasks. After each epoch, a shuffle migrates
each island's best packing to the next island in a ring. Underfilled sequences are then repacked across pools, so
that unused capacity does not accumulate with the number of pools.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.corpus import (
    map_batches,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from cellmeter.llm.kernels.genetic import Island
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    from_binary,
    from_lists,
    parent_indices,
    concat_ranges,
    to_binary,
)
from cellmeter.llm.tokenizer import Tokenizer
from cellmeter.workspace import MaterializeFn, materialize, scratch

SEQUENCE_CAPACITY = 2_048
EOS_TOKEN_ID = 0


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. ``population`` and ``generations`` are per island, per epoch."""

    pool_pieces: int = 8_192
    islands: int = 4
    epochs: int = 3
    generations: int = 30
    population: int = 4
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the result only if it exceeds ``capacity``.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``, and its token
    ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter than ``capacity``. Null or
    empty text yields just the EOS token, duplicate rows yield duplicate pieces, and other columns are dropped.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        token_ids, bounds = tokenizer.encode(batch["text"])
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = parent_indices(counts_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary(
                np.insert(token_ids, bounds[1:], eos_token_id).astype(
                    "<u4", copy=False
                ),
                counts_to_offsets(lengths),
            ),
        }

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within it to ``tokenize_into_pieces`` rows, preserving other columns.

    Pieces are contiguous and no sequence exceeds ``capacity``. No pool uses more sequences than best-fit
    decreasing would, and underfilled sequences are repacked across pools while that reduces the sequence count.
    The result is independent of row order and partitioning, except that rows with the same ``doc_id``,
    ``piece`` and ``length`` may swap placements. Empty input produces no sequences.
    """
    row_id_col = unique_column_name(pieces, "piece_row")
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    num_pools = -(-indexed_pieces.count() // config.pool_pieces) or 1
    piece_hash = F.xxhash64(F.lit(config.seed), "doc_id", "piece", "length")
    items = indexed_pieces.select(
        piece_hash.alias("ticket"), F.col(row_id_col).alias("row"), "length"
    )
    with scratch(pieces.sparkSession, "packing") as store:
        pools = store(_assign_pools(items, num_pools, config, store))
        best_packings = _with_best_packing(pools, num_pools, capacity, config, store)
        sequence_ids = F.transform(
            F.sequence(F.lit(0), F.col("needed") - 1),
            lambda bin_idx: bin_idx * num_pools + F.col("pool"),
        )
        placements = _compute_placements(
            best_packings.withColumn("sequence_ids", sequence_ids)
        )
        if num_pools > 1:
            placements = _repack_underfilled(store(placements), capacity, config, store)
        placements = materialize(
            placements.select("row", "sequence_id", "offset"), "sequence-places"
        )
    return (
        indexed_pieces.drop("sequence_id", "offset")
        .join(placements.withColumnRenamed("row", row_id_col), row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_pools(
    items: DataFrame, num_pools: int, config: EvolutionConfig, store: MaterializeFn
) -> DataFrame:
    """Hash-partition ``items`` into pools. Heavily duplicated pieces are distributed by row id to avoid skew."""
    key_counts = items.groupBy("ticket").count()
    hot_keys = store(key_counts.where(F.col("count") > config.pool_pieces // 8))
    partition_key = F.when(F.col("count").isNull(), F.col("ticket")).otherwise(
        F.xxhash64("row")
    )
    items_by_pool = items.join(hot_keys, "ticket", "left").groupBy(
        F.pmod(partition_key, F.lit(num_pools)).alias("pool")
    )
    return items_by_pool.agg(
        F.sort_array(F.collect_list(F.struct("ticket", "row", "length"))).alias("items")
    )


def _with_best_packing(
    pools: DataFrame,
    num_pools: int,
    capacity: int,
    config: EvolutionConfig,
    store: MaterializeFn,
) -> DataFrame:
    """Add the bin assignments (``bins``) and bin count (``needed``) from each pool's best island."""
    islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<binary>").alias("population"),
    )
    for epoch in range(config.epochs):
        islands = store(
            _evolve_islands(
                _migrate_elites(islands, num_pools, config), epoch, capacity, config
            )
        )
    best_packing = F.min_by(F.col("population")[0], F.struct("cost", "island"))
    num_bins = F.min(F.col("cost")[0]).cast("long")
    return pools.join(
        islands.groupBy("pool").agg(
            best_packing.alias("bins"), num_bins.alias("needed")
        ),
        "pool",
    )


def _repack_underfilled(
    placements: DataFrame, capacity: int, config: EvolutionConfig, store: MaterializeFn
) -> DataFrame:
    """Repack underfilled sequences until they fit in one pool or a pass no longer reduces the sequence count.

    Each pool receives whole sequences and reuses their ids. A new packing is accepted only if it uses fewer sequences.
    """
    while True:
        loads = placements.groupBy("sequence_id").agg(
            F.sum("length").alias("load"), F.count("*").alias("pieces")
        )
        underfilled = store(loads.where(F.col("load") < capacity))
        unused_capacity, num_pieces = underfilled.agg(
            F.sum(capacity - F.col("load")), F.sum("pieces")
        ).first()
        if (unused_capacity or 0) < capacity:
            return placements
        num_pools = -(-num_pieces // config.pool_pieces)
        pools = store(_assign_pools_by_load(placements, underfilled, config))
        best_packings = _with_best_packing(pools, num_pools, capacity, config, store)
        improved = store(
            _compute_placements(
                best_packings.where(F.col("needed") < F.array_size("sequence_ids"))
            )
        )
        if improved.isEmpty():
            return placements
        placements = store(
            placements.join(improved, "row", "left_anti").unionByName(improved)
        )
        if num_pools == 1:
            return placements


def _assign_pools_by_load(
    placements: DataFrame, underfilled: DataFrame, config: EvolutionConfig
) -> DataFrame:
    """Return the ``items`` and ``sequence_ids`` of each ``pool``, assigning sequences in order of load.

    This groups the emptiest sequences together, where repacking can save the most.
    """
    # The unpartitioned window is safe: it has one row per distinct load, so fewer rows than the sequence capacity.
    preceding_pieces = F.sum("peers").over(Window.orderBy("load")) - F.col("peers")
    load_histogram = (
        underfilled.groupBy("load")
        .agg(F.sum("pieces").alias("peers"))
        .withColumn("before", preceding_pieces)
    )
    rank = F.col("before") + F.pmod(
        F.xxhash64(F.lit(config.seed), "sequence_id"), F.col("peers")
    )
    assignments = underfilled.join(load_histogram, "load").select(
        "sequence_id", F.floor(rank / config.pool_pieces).alias("pool")
    )
    return (
        placements.join(assignments, "sequence_id")
        .groupBy("pool")
        .agg(
            F.sort_array(F.collect_list(F.struct("ticket", "row", "length"))).alias(
                "items"
            ),
            F.sort_array(F.collect_set("sequence_id")).alias("sequence_ids"),
        )
    )


def _migrate_elites(
    islands: DataFrame, num_pools: int, config: EvolutionConfig
) -> DataFrame:
    """Copy each island's best packing, if it has one yet, into the population of the next island in the ring."""
    migrants = islands.select(
        "pool",
        ((F.col("island") + 1) % config.islands).alias("island"),
        F.slice("population", 1, 1).alias("population"),
    )
    # Rows are small but compute-heavy, so set the partition count rather than let Spark size tasks by bytes.
    parallelism = islands.sparkSession.sparkContext.defaultParallelism
    combined = islands.unionByName(migrants, allowMissingColumns=True)
    return (
        combined.repartition(max(parallelism, num_pools // 8), "pool", "island")
        .groupBy("pool", "island")
        .agg(
            F.first("lengths", ignorenulls=True).alias("lengths"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("population")))
            ).alias("population"),
        )
    )


def _evolve_islands(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch and return its ``population`` (best first) and the best packing's ``cost``."""

    def evolve_batch(batch: pa.RecordBatch) -> dict:
        populations, costs = [], []
        for pool_id, island_id, lengths, serialized_population in _iter_rows(
            batch, "pool", "island", "lengths", "population"
        ):
            rng = np.random.default_rng(
                [config.seed, pool_id.as_py(), island_id.as_py(), epoch]
            )
            island = Island(lengths.values.to_numpy(), capacity, rng)
            population = [
                np.frombuffer(bins, np.int32) for bins in serialized_population.as_py()
            ]
            population = population or island.founders(config.population)
            population = island.evolve(
                population, config.population, config.generations
            )
            populations.append([bins.tobytes() for bins in population])
            costs.append(island.cost(population[0]))
        results = {
            "population": pa.array(populations, pa.list_(pa.binary())),
            "cost": np.array(costs, float),
        }
        return {
            **{name: batch[name] for name in ("pool", "island", "lengths")},
            **results,
        }

    schema = "pool long, island int, lengths array<long>, population array<binary>, cost array<double>"
    return map_batches(islands, evolve_batch, schema)


def _compute_placements(best_packings: DataFrame) -> DataFrame:
    """Compute each item's sequence and offset from its pool's best packing, mapping bins to ``sequence_ids``."""

    def place_items(batch: pa.RecordBatch) -> dict:
        items, (bins, bounds) = batch["items"].flatten(), from_binary(
            batch["bins"], np.int32
        )
        available_ids, id_bounds = from_lists(batch["sequence_ids"])
        sequence_ids = available_ids[id_bounds[parent_indices(bounds)] + bins]
        order = np.argsort(sequence_ids, kind="stable")
        sequence_ids = sequence_ids[order]
        batch_offsets = counts_to_offsets(items.field("length").to_numpy()[order])
        offsets = (
            batch_offsets[:-1]
            - batch_offsets[np.searchsorted(sequence_ids, sequence_ids)]
        )
        sorted_columns = {
            name: items.field(name).take(order) for name in ("ticket", "row", "length")
        }
        return {**sorted_columns, "sequence_id": sequence_ids, "offset": offsets}

    return map_batches(
        best_packings,
        place_items,
        "ticket long, row long, length long, sequence_id long, offset long",
    )


def _iter_rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(*(batch[name] for name in column_names), strict=True)
