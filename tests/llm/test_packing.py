import collections

import numpy as np
import pyarrow as pa
import pytest

from cellmeter.llm.kernels.genetic import Island
from cellmeter.llm.packing import (
    EvolutionConfig,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from tests.compare import collect_records, values
from tests.llm.corpora import make_corpus, random_text


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate length triplets that each fill a bin of 1,000 exactly, an optimum that best-fit decreasing misses."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    small = rng.integers(250, 260, num_bins)
    return np.concatenate([large, small, 1000 - large - small])


def make_pieces(spark, lengths, ids=None):
    ids = range(len(lengths)) if ids is None else ids
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "piece": [0] * len(lengths), "length": lengths})
    )


def validated_sequence_lengths(packed, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return the sequence lengths."""
    end_offsets = collections.Counter()
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def test_documents_round_trip_through_packed_sequences(tokenizer, ids_of):
    texts = [random_text(num_words, num_words) for num_words in range(60)] + [
        None,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "<|endoftext|> é",
    ]
    packed = pack_pieces(
        tokenize_into_pieces(make_corpus(texts), tokenizer, capacity=64),
        64,
        EvolutionConfig(pool_pieces=40),
    )
    assert (
        len(validated_sequence_lengths(packed, 64))
        <= 1.06 * sum(len(ids_of(text)) + 1 for text in texts) / 64
    )

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_records(assemble_sequences(packed))
    }
    restored = [[] for _ in texts]
    for row in collect_records(packed, "doc_id", "piece"):
        assert row["start"] == len(restored[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 64
        )
        restored[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
    assert restored == [[*ids_of(text), 0] for text in texts]


def test_evolution_improves_on_initial_population():
    island = Island(
        np.random.default_rng(0).integers(200, 500, 200), 1000, np.random.default_rng(0)
    )
    initial_population = island.founders(4)
    assert (
        island.cost(island.evolve(initial_population, 4, 300)[0])[0]
        < min(map(island.cost, initial_population))[0]
    )


def test_evolution_from_best_fit_decreasing_approaches_known_optimum():
    island = Island(make_triplet_lengths(40), 1000, np.random.default_rng(0))
    initial_population = island.founders(1)
    assert (
        island.cost(island.evolve(initial_population, 4, 300)[0])[0]
        <= 42
        < 45
        <= island.cost(initial_population[0])[0]
    )


def test_crossover_inherits_full_bins_and_assigns_each_item_once():
    lengths = make_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    optimal_packing = np.tile(np.arange(40, dtype=np.int32), 3)
    (parent,) = island.founders(1)
    for _ in range(20):
        child = island.crossover(parent, optimal_packing)
        assert (
            child.min() == 0
            and 0
            < np.bincount(child, lengths).min()
            <= np.bincount(child, lengths).max()
            <= 1000
        )
        assert (child.reshape(3, 40) == child[:40]).all(axis=0).any()


def test_packing_improves_with_more_epochs_and_is_independent_of_partitioning(spark):
    pieces = make_pieces(spark, make_triplet_lengths(40))
    short_run, long_run = (
        pack_pieces(pieces, 1000, EvolutionConfig(epochs=epochs)) for epochs in (1, 3)
    )
    short_cost, long_cost = (
        (len(lengths), -np.dot(lengths, lengths))
        for lengths in (
            validated_sequence_lengths(short_run, 1000),
            validated_sequence_lengths(long_run, 1000),
        )
    )
    assert long_cost < short_cost
    assert values(pack_pieces(pieces.repartition(5), 1000)) == values(long_run)


def test_duplicate_rows_are_distributed_across_pools(spark):
    packed = pack_pieces(
        make_pieces(spark, [25] * 1200, ids=[7] * 1200),
        100,
        EvolutionConfig(pool_pieces=200, epochs=1),
    )
    assert sum(validated_sequence_lengths(packed, 100)) == 30_000
    assert (
        max(
            collections.Counter(
                sequence_id % 6 for (sequence_id,) in values(packed, "sequence_id")
            ).values()
        )
        < 300
    )


def test_unused_capacity_does_not_accumulate_across_pools(spark):
    pieces = make_pieces(spark, [25] * 800)
    config = EvolutionConfig(pool_pieces=20, islands=2, epochs=1)
    packed = pack_pieces(pieces, 100, config)
    assert validated_sequence_lengths(packed, 100) == [100] * 200
    assert values(packed, "doc_id") == [(doc_id,) for doc_id in range(800)]
    assert values(pack_pieces(pieces.repartition(5), 100, config)) == values(packed)


def test_keeps_underfilled_sequences_that_cannot_be_merged(spark):
    packed = pack_pieces(
        make_pieces(spark, [60] * 90),
        100,
        EvolutionConfig(pool_pieces=20, islands=2, epochs=1),
    )
    assert validated_sequence_lengths(packed, 100) == [60] * 90


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        Island(np.array([3, 11]), 10, np.random.default_rng(0))
